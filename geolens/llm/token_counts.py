"""Token counts: how many tokens each text has, without shipping the tokens.

Tasks receive Arrow batches, split them into slices of equal size in bytes, cut long
texts at boundaries that the tokenizer respects, and return lengths only.

A null text counts as empty. Rows keep their order, and a column that has the name
of a new one is replaced.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens.llm.tokenizing import encoder, read_tokenizer


def with_token_counts(df: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) to each row."""
    spec = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = encoder(spec.value)
        for batch in batches:
            yield pa.array(counter.counts(batch))

    source = F.col(text)
    counted = df.withColumns({"n_bytes": F.coalesce(F.octet_length(source), F.lit(0)).cast("long"), "n_tokens": n_tokens(source)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
