"""Small raw-table folders built by the tests.

Every value here is made up for the tests: user agents, addresses, user
names, domains and channel names are invented, not taken from real logs.
"""

from __future__ import annotations

import random
from datetime import datetime, timezone
from pathlib import Path

CHROME = "Mozilla/5.0 (X11) AppleWebKit/537.36 Chrome/90.0.1.2 Safari/537.36"
SAFARI = "Mozilla/5.0 (Mac) AppleWebKit/605.1.15 Version/14.1 Safari/605.1.15"
FIREFOX = "Mozilla/5.0 (X11; rv:88.0) Gecko/20100101 Firefox/88.0"
EDGE = CHROME + " Edg/90.0.8"

# Two invented ranges: 10.0.0.0-10.0.0.255 is city X, 10.0.1.0-10.0.1.255 city Y.
RANGE_LINES = [
    "10.0.0.0|167772160|167772415|10.0.0.255|X|P|isp",
    "10.0.1.0|167772416|167772671|10.0.1.255|Y|P|isp",
]
IP_X, IP_Y, IP_NONE = "10.0.0.5", "10.0.1.5", "10.0.2.5"


def millis(day: str, hhmm: str) -> str:
    t = datetime.strptime(day + hhmm, "%Y%m%d%H:%M").replace(tzinfo=timezone.utc)
    return str(int(t.timestamp() * 1000))


def file_name(kind: str, day: str, host: str = "h1") -> str:
    return f"{host}.{kind}.{day[:4]}-{day[4:6]}-{day[6:]}.log"


def login_line(day, hhmm, domain, ip, channel="c1", load="500ms", user="u1", agent=CHROME, theme="theme=dark"):
    return f"INFO {millis(day, hhmm)}|{agent}|{ip}|{user}|1|{channel}|{domain}|{domain}.draft|password|pages=3|backups=1|{theme}|{load}"


def action_line(day, hhmm, domain, channel="c1", method="/page/save", params="id=1,name=home", ms="42ms", agent=CHROME):
    return f"INFO {millis(day, hhmm)}|{agent}|{IP_X}|u1|1|{channel}|{domain}|{domain}.draft|{method}|{params}|{ms}"


def timeout_line(day, hhmm, domain, channel="c1", info='{"navigationStart":1,"loadEventEnd":20001}', agent=CHROME):
    return f"INFO {millis(day, hhmm)}|{agent}|{IP_X}|u1|1|{channel}|{domain}|{domain}.draft|/home|{info}"


def write_tables(spark, folder: Path, logins, actions, timeouts, products=None, registry=None, snapshots=None, ranges=None) -> str:
    """Write the seven raw tables; log arguments are lists of (file_name, line)."""
    folder.mkdir(parents=True, exist_ok=True)
    lines = "file_name string, line string"
    spark.createDataFrame(logins, lines).write.parquet(str(folder / "login_lines.parquet"))
    spark.createDataFrame(actions, lines).write.parquet(str(folder / "action_lines.parquet"))
    spark.createDataFrame(timeouts, lines).write.parquet(str(folder / "timeout_lines.parquet"))
    spark.createDataFrame([(r,) for r in (ranges or RANGE_LINES)], "line string").write.parquet(str(folder / "ip_ranges.parquet"))
    products = products if products is not None else [(1, "Channel One", "c1", "p", "p1", "m", "rest")]
    spark.createDataFrame(
        products, "id bigint, name string, unittype string, product string, productid string, manager string, apitype string"
    ).write.parquet(str(folder / "product_lines.parquet"))
    spark.createDataFrame(
        registry or [], "user_name string, ip string, city string, channel string, site_domain string, day string"
    ).write.parquet(str(folder / "site_registry.parquet"))
    spark.createDataFrame(
        snapshots or [], "month string, fetched_at timestamp, payload string"
    ).write.parquet(str(folder / "resource_snapshots.parquet"))
    return str(folder)


def random_tables(spark, folder: Path, days: list[str], seed: int) -> str:
    """Raw tables of few sites and users over ``days``, so that days depend on each other."""
    rng = random.Random(seed)
    sites, channels = [f"s{i}" for i in range(12)], ["c1", "c2"]
    logs = {"login": [], "newAction": [], "overtime": []}
    for day in days:
        for _ in range(8):
            site, channel, at = rng.choice(sites), rng.choice(channels), f"{rng.randrange(24):02}:{rng.randrange(60):02}"
            user = rng.choice(["u1", "u2", "u3 ", ""])
            line = login_line(day, at, site, rng.choice([IP_X, IP_Y, IP_NONE]), channel, f"{rng.randrange(20000)}ms", user)
            logs["login"].append((file_name("login", day), line))
            logs["newAction"].append((file_name("newAction", day), action_line(day, at, rng.choice(sites), channel)))
            method = action_line(day, at, site, channel, "/page/deletePage", "id=1,pageName=home")
            logs["newAction"].append((file_name("newAction", day, "h2"), method))
            logs["overtime"].append((file_name("overtime", day), timeout_line(day, at, rng.choice(sites), channel)))
        logs["login"].append((file_name("login", day), f"broken {user}|agent|{IP_X}|u1"))
    registry = [("u0", IP_X, "X", "c1", "s0", "20231230")]
    return write_tables(spark, folder, *logs.values(), registry=registry)
