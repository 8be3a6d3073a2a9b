import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablepulse.llm.tasks import map_batches, map_texts, map_tiles
from tests.compare import collect_sorted_rows


def test_map_batches_limits_arrow_batch_bytes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "repeat(string(id), 2000) AS text"
    )
    assert max(
        collect_sorted_rows(map_batches(texts_df, get_batch_sizes, "size long"))
    ) < (5 * 2**20,)


def test_map_tiles_reassembles_tiles_split_across_batches(spark):
    df = spark.range(25_000).selectExpr("struct(int(id >= 24990) AS number) AS tile")
    assert collect_sorted_rows(
        map_tiles(df, lambda tile: {"rows": np.array([len(tile)])}, "rows long")
    ) == [(10,), (24_990,)]


def test_map_texts_replaces_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_utf8 = F.lit(b"caf\xe9").cast("string")
    assert collect_sorted_rows(
        map_texts(spark.range(1), {}, invalid_utf8, zip, "text string")
    ) == [("caf�",)]
