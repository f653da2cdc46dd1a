"""Reading raw log files by day."""

from sitepulse.sources.logs import read_log_files, tag_lines
from tests.builders import IP_X, file_name, login_line


def test_read_log_files_selects_days(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    days = ["20240130", "20240131"]
    for day in days:
        lines = [login_line(day, "08:00", "a", IP_X), login_line(day, "08:00", "a", IP_X)]
        (folder / file_name("login", day)).write_text("\n".join(lines) + "\n")
    (folder / file_name("newAction", days[0])).write_text("x\n")
    one = tag_lines(read_log_files(spark, str(folder), "login", ["20240131"])).collect()
    assert [(r["kind"], r["day"]) for r in one] == [("login", "20240131")] * 2
    assert read_log_files(spark, str(folder), "login", ["20240301"]).count() == 0
    assert read_log_files(spark, str(folder), "login").count() == 4
