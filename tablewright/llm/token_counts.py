"""Token counts of whole documents, without keeping any ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.chunks import encoder
from tablewright.llm.texts import map_texts


def count_tokens(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every document, by the tokenizer file ``tokenizer``.

    Texts reach the tokenizer in batches of about equal bytes, and long ones are
    cut at boundaries that no token crosses, so memory does not follow the length
    of a document. Only the lengths of encodings are kept. Null and empty texts
    count 0; a repeated row is counted again; an empty table gives an empty one.
    """
    def make():
        lengths = encoder(tokenizer, len)

        def count(texts):
            texts = [t or "" for t in texts]
            lengths.learn(texts)
            return {"n_tokens": [lengths.length(t) for t in texts],
                    "n_bytes": [len(t.encode()) for t in texts]}
        return count

    return map_texts(docs, text, [id], make, "n_bytes bigint, n_tokens bigint")


def mark_long(counts: DataFrame, limit: int) -> DataFrame:
    """Adds ``over_limit``: whether a document has more than ``limit`` tokens."""
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
