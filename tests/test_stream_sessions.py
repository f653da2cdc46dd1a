"""The session stream against the batch job, with files in any order and restarts."""

import random

from sitepulse.constants import ACTION_KIND, LOGIN_KIND, TIMEOUT_KIND
from sitepulse.plans import cleaning, sequences
from sitepulse.streaming import sessions
from sitepulse.streaming.sessions import run_editor_sessions
from tests.builders import IP_X, action_line, file_name, login_line, timeout_line

DAY = "20240201"


def test_stream_equals_batch(spark, tmp_path):
    rng = random.Random(9)

    def at():
        return f"{rng.randrange(6):02}:{rng.randrange(60):02}"

    lines = {
        LOGIN_KIND: [login_line(DAY, at(), rng.choice("ab"), IP_X, user=rng.choice(["u1", "u2", ""])) for _ in range(30)],
        ACTION_KIND: [action_line(DAY, at(), rng.choice("ab")) for _ in range(30)],
        TIMEOUT_KIND: [timeout_line(DAY, at(), rng.choice(["a", "b", "null"])) for _ in range(30)],
    }
    landings = {kind: str(tmp_path / kind) for kind in lines}
    frames = {kind: spark.createDataFrame([(file_name(kind, DAY), line) for line in rows], "file_name string, line string") for kind, rows in lines.items()}
    want = sequences.editor_sessions(*[cleaning.accepted_lines(frame, kind) for kind, frame in frames.items()]).collect()

    seen = []
    for wave in range(2):  # the second run goes on where the first stopped
        for kind, frame in frames.items():
            rows = frame.collect()[wave::2]
            for part in (rows[::2], rows[1::2]):
                spark.createDataFrame(part, frame.schema).coalesce(1).write.mode("append").parquet(landings[kind])
        found = run_editor_sessions(spark, landings, str(tmp_path / "out"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
        seen.append(sorted(map(tuple, found.collect())))
    assert seen[1] == sorted(map(tuple, want))
    assert 0 < sum(sum(row[4:]) for row in seen[0]) < sum(sum(row[4:]) for row in seen[1])


def test_batch_is_parsed_once_and_split_finely(spark, tmp_path, monkeypatch):
    written = []
    write = sessions.write_batch_partitions

    def spy(frame, *rest):
        partitions = frame.sparkSession.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "0")
        written.append((frame._jdf.queryExecution().optimizedPlan().toString(), int(partitions)))
        write(frame, *rest)

    monkeypatch.setattr(sessions, "write_batch_partitions", spy)
    makers = {LOGIN_KIND: lambda: login_line(DAY, "01:00", "a", IP_X), ACTION_KIND: lambda: action_line(DAY, "01:01", "a"), TIMEOUT_KIND: lambda: timeout_line(DAY, "01:02", "a")}
    landings = {kind: str(tmp_path / kind) for kind in makers}
    for kind, make in makers.items():
        spark.createDataFrame([(file_name(kind, DAY), make())], "file_name string, line string").write.parquet(landings[kind])
    run_editor_sessions(spark, landings, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert written
    for plan, partitions in written:
        assert "_ms#" not in plan  # a column of the batch itself, whose lines would be parsed again
        assert partitions >= 1000
