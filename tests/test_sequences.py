"""Sessions, city jumps and actions before timeouts, with hand-worked rows. All lines are made up for the tests."""

import pytest

from sitepulse import jobs
from tests.builders import IP_NONE, IP_X, IP_Y, action_line, file_name, login_line, timeout_line, write_tables

DAY, NEXT = "20240105", "20240106"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    login, action, timeout = (file_name(k, DAY) for k in ("login", "newAction", "overtime"))
    logins = [
        (login, login_line(DAY, "08:00", "a.example", IP_X)),
        (login, login_line(DAY, "08:59", "a.example", IP_Y)),
        (login, login_line(DAY, "09:59", "b.example", IP_X)),
        (login, login_line(DAY, "11:00", "b.example", IP_Y)),
        (login, login_line(DAY, "11:10", "b.example", IP_NONE)),
        (login, login_line(DAY, "11:20", "b.example", IP_X, user="")),
        (login, login_line(DAY, "23:50", "c.example", IP_X, channel="c2")),
    ]
    actions = [
        (action, action_line(DAY, "08:30", "a.example", method="/page/open")),
        (action, action_line(DAY, "08:30", "a.example", method="/page/copy")),
        (action, action_line(DAY, "23:55", "c.example", method="/page/save")),
    ]
    timeouts = [
        (timeout, timeout_line(DAY, "08:30", "a.example")),
        (timeout, timeout_line(DAY, "09:00", "a.example")),
        (timeout, timeout_line(DAY, "09:01", "a.example")),
        (timeout, timeout_line(NEXT, "00:20", "c.example", channel="c2")),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("sequences") / "tables", logins, actions, timeouts)


def test_a_pause_of_over_half_an_hour_starts_a_session(spark, folder):
    rows = jobs.editor_sessions(spark, folder).selectExpr(
        "site_domain", "unix_seconds(session_end) - unix_seconds(session_start)", "logins", "actions", "timeouts"
    )
    assert sorted(map(tuple, rows.collect())) == [
        ("a.example", 61 * 60, 2, 2, 3),
        ("b.example", 0, 1, 0, 0),
        ("b.example", 10 * 60, 2, 0, 0),
        ("c.example", 30 * 60, 1, 1, 1),
    ]


def test_cities_change_within_an_hour(spark, folder):
    rows = jobs.login_city_jumps(spark, folder).select("user_name", "from_city", "to_city", "gap_ms")
    assert sorted(map(tuple, rows.collect())) == [("u1", "X", "Y", 59 * 60000), ("u1", "Y", "X", 60 * 60000)]


def test_smallest_of_the_latest_methods_counts(spark, folder):
    rows = {r["method_name"]: tuple(r)[1:] for r in jobs.actions_before_timeouts(spark, folder).collect()}
    assert rows == {
        "/page/copy": (1, 2, 1, 2.0),
        "/page/open": (1, 0, 0, 0.0),
        "/page/save": (1, 1, 1, 1.0),
        None: (0, 1, 1, None),
    }


def test_shares_of_a_month_add_up(spark, folder):
    rows = {r["channel"]: tuple(r)[2:] for r in jobs.channel_mix_monthly(spark, folder).collect()}
    assert rows == {"c1": (2, 2, 1, 2 / 3, 2 / 3, 0.5), "c2": (1, 1, 1, 1 / 3, 1 / 3, 0.5)}
