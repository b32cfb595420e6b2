"""Token counts of a document's sections, from one encoding of the whole document."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bpe import codec, read_ranks

SECTION_BREAK = r"\n"
RULES = ("start", "majority")


def section_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", section_break: str = SECTION_BREAK,
                   rule: str = "start", ranks: dict[bytes, int] | None = None) -> DataFrame:
    """(key, section, start_byte, end_byte, n_tokens) for every section of every whole text.

    Sections follow one another without gaps, each ending with the break
    that closes it.  The document is encoded once, so its section counts add
    up to its token count.  A token across a boundary goes to the section in
    which it starts, or, by the rule ``majority``, to the one that holds the
    byte in its middle.  Null and empty texts have no sections.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; expected one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def counted(batches):
        breaks = re.compile(section_break.encode())
        for batch in batches:
            rows, numbers, starts, ends, counts = [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                data = (value.as_py() or "").encode()
                if not data:
                    continue
                edges = np.unique([0, *(m.end() for m in breaks.finditer(data)), len(data)])
                lengths = codec(shared).lengths[codec(shared).encode(data.decode())]
                at = np.cumsum(lengths) - lengths
                if rule == "majority":
                    at = at + lengths // 2
                first = np.searchsorted(at, edges)
                rows.append(np.full(len(edges) - 1, row))
                numbers.append(np.arange(1, len(edges)))
                starts.append(edges[:-1])
                ends.append(edges[1:])
                counts.append(np.diff(first))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))),
                     *[pa.array(np.concatenate(c), pa.int64()) for c in (numbers, starts, ends, counts)]],
                    names=[key, "section", "start_byte", "end_byte", "n_tokens"])

    rows = docs.select(F.col(key).cast("long").alias(key), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(counted, f"`{key}` long, section long, start_byte long, end_byte long, n_tokens long")
