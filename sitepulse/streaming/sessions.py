"""Editor sessions that follow the three logs while their files arrive.

Each micro-batch is reduced to sessions first, which are stored for the rest of the
batch, so a busy user costs no more than others and lines are parsed once. These are joined with the sessions stored so far of the same users and sites:
a late line lengthens a session, starts one before it, or joins two. The corrected
sessions are stored as a new version under the batch's number; the latest version of
a user and site holds. A batch that runs again after a stop replaces its own version and
reads only earlier ones, so no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.constants import ACTION_KIND, LOGIN_KIND, TIMEOUT_KIND
from sitepulse.plans import cleaning, sequences
from sitepulse.storage import ScratchTables
from sitepulse.streaming.common import read_landed_lines, run_until_caught_up, write_batch_partitions
from sitepulse.warehouse import Warehouse

SESSIONS = "sessions"
SESSIONS_DDL = (
    "user_name string, site_domain string, _start bigint, _end bigint, logins bigint, actions bigint, timeouts bigint, batch_id bigint"
)

# Sorting needs memory for a whole partition. Many small ones, joined again up to this
# size by adaptive execution, keep that memory the same however large a batch is.
PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def _latest(versions: DataFrame) -> DataFrame:
    newest = F.max("batch_id").over(Window.partitionBy("user_name", "site_domain"))
    return versions.withColumn("_newest", newest).where("batch_id = _newest").drop("batch_id", "_newest")


def editor_sessions_stream(spark: SparkSession, landings: dict[str, str], output: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """``landings`` gives the folder of each log kind; one log may run ahead of the others."""
    lines = {kind: read_landed_lines(spark, landings[kind], max_files_per_trigger) for kind in (LOGIN_KIND, ACTION_KIND, TIMEOUT_KIND)}
    rows = sequences.session_rows(*[cleaning.accepted_lines(frame, kind) for kind, frame in lines.items()])

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession  # the stream's own copy: its settings hold for no other query
        for name, value in PARTITION_SETTINGS.items():
            session.conf.set(name, value)
        scratch = ScratchTables(session, "fresh-sessions")
        fresh = scratch.store(sequences.session_spans(batch))
        earlier = Warehouse(session, output).read(SESSIONS, SESSIONS_DDL).where(F.col("batch_id") < batch_id)
        known = _latest(earlier.join(fresh.select("user_name", "site_domain"), ["user_name", "site_domain"], "left_semi"))
        merged = sequences.merge_sessions(fresh.unionByName(known))
        write_batch_partitions(merged, f"{output}/{SESSIONS}", batch_id, [])
        scratch.drop(fresh)

    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def current_sessions(spark: SparkSession, output: str) -> DataFrame:
    """All sessions as the lines seen so far make them."""
    return sequences.session_table(_latest(Warehouse(spark, output).read(SESSIONS, SESSIONS_DDL)))


def run_editor_sessions(spark: SparkSession, landings: dict[str, str], output: str, checkpoint: str, **options) -> DataFrame:
    run_until_caught_up(editor_sessions_stream(spark, landings, output, checkpoint, **options))
    return current_sessions(spark, output)
