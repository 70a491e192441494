"""Deduplicate stream messages, no matter how late they are redelivered.

Spark's streaming deduplication shuffles every copy of a message to the task holding its state, so
a producer stuck in a retry loop would cause severe skew. Instead, duplicates within a batch are
aggregated map-side before the shuffle, then checked against a table of already processed IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickerlake.sinks.commits import AppendOnlyTables


def count_deliveries(batch: DataFrame, tables: AppendOnlyTables) -> DataFrame:
    """Deduplicate a batch, adding each message's delivery count (`n_rows`) and an `is_new` flag.

    A message is new if its ID is not in the `applied` table. Only files that overlap the batch's
    ID range are read from that table.
    """
    messages = batch.groupBy(batch.columns).agg(count("*").alias("n_rows"))
    if not tables.exists():
        return messages.withColumn("is_new", lit(True))
    id_range = batch.agg(F.min("message_id"), F.max("message_id")).first()
    applied_ids = tables.read("applied").filter(col("message_id").between(*id_range))
    flagged = messages.join(
        applied_ids.withColumn("is_new", lit(False)), "message_id", "left"
    )
    return flagged.fillna({"is_new": True})
