"""All snapshots of every sheet as line versions with the time they were valid.

Most lines stay the same from one export to the next, so the versions take far
less room than the snapshots, and any past sheet can be rebuilt from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import KEYS, MEASURES
from .exports import positions

CONTENT = ["workbook_id", *KEYS, *MEASURES]
#: Successive exports whose lines are joined into runs before runs are joined with each other.
STRETCH = 1_024


def ledger_versions(ledger: DataFrame, exports: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per longest run of successive exports that hold a line's content equally often.

    ``ledger`` has the cleaned lines of all exports.  Exports without lines end
    every run; ``valid_to`` is null while no later export exists.
    """
    order = positions(exports.select("workbook_id", "export_id", "exported_at")).drop("of")
    held = ledger.groupBy(*CONTENT, "export_id").agg(F.count(F.lit(1)).alias("copies"))
    placed = held.join(order.drop("workbook_id"), "export_id")

    # Successive positions and their row numbers rise together within a run.
    line = [*CONTENT, "copies"]
    part = [*line, "stretch"]
    row = F.row_number().over(Window.partitionBy(*part).orderBy("position"))
    export = F.struct("position", "export_id", "exported_at")
    short = (
        placed.withColumn("stretch", F.floor(F.col("position") / stretch)).withColumn("run", F.col("position") - row)
        .groupBy(*part, "run").agg(F.min(export).alias("first"), F.max(export).alias("last"))
    )
    along = Window.partitionBy(*line).orderBy("first.position")
    begins = F.coalesce(F.col("first.position") > F.lag("last.position").over(along) + 1, F.lit(True))
    runs = (
        short.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(along))
        .groupBy(*line, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("next", F.col("last.position") + 1)
    )
    following = order.select("workbook_id", F.col("position").alias("next"), F.col("exported_at").alias("valid_to"))
    return runs.join(following, ["workbook_id", "next"], "left").select(
        *line, F.col("first.export_id").alias("first_export_id"), F.col("last.export_id").alias("last_export_id"),
        (F.col("next") - F.col("first.position")).alias("exports"), F.col("first.exported_at").alias("valid_from"), "valid_to",
    )


def lines_of_exports(versions: DataFrame, exports: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines' contents of the exports in ``wanted`` (column export_id), rebuilt from versions."""
    taken = exports.select("workbook_id", "export_id", F.struct("exported_at", "export_id").alias("taken"))
    ends = taken.select(F.col("export_id").alias("last_export_id"), F.col("taken").alias("until"))
    asked = taken.join(wanted.select("export_id").distinct(), "export_id")
    since = F.struct(F.col("valid_from").alias("exported_at"), F.col("first_export_id").alias("export_id"))
    return (
        versions.join(ends, "last_export_id").join(asked, "workbook_id")
        .where((since <= F.col("taken")) & (F.col("taken") <= F.col("until")))
        .select("export_id", *CONTENT, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")
    )
