"""Language identification by compression.

For each language, Zstandard gets a dictionary of raw text in that language. A text is
compressed with each dictionary; it is in the language whose dictionary makes it smallest.
Texts for which the two smallest sizes are close are rejected.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estateflow.llm.texts import slices, with_columns

UNKNOWN = "und"
# Text per language in its dictionary, in bytes, and rows that are drawn to fill it.
DICTIONARY_BYTES = 256 << 10
TRAINING_ROWS = 600
# A long text is compressed in parts, so that the dictionary serves all of it.
PART_BYTES = 8 << 10
# Least saving of the best dictionary over the second best, as a share of its size.
MIN_MARGIN = 0.01
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The words of a text in lower case, with one space around each."""
    words = NOT_LETTERS.sub(" ", text.lower()).strip()
    # Fractions and other numerals count as word characters, but are no letters.
    return f" {words} ".encode() if any(map(str.isalpha, words)) else b""


def learn_dictionaries(labelled: DataFrame, text: str = "text", language: str = "lang", rows: int = TRAINING_ROWS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary of at most ``size`` bytes of raw text per language.

    Each language is drawn evenly from its rows by a hash of the text, about ``rows`` of
    them, which bounds what the driver receives. Null texts and languages don't count.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    counts = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows / n))))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    # Equal texts are drawn together, however many there are, so one of each goes to the driver.
    drawn = labelled.where(place < share[F.col("language")]).withColumn("text", F.substring("text", 1, size)).distinct().orderBy(F.xxhash64("text", F.lit(1)))
    found: dict[str, list[bytes]] = {k: [] for k in counts}
    for row in drawn.toLocalIterator():
        found[row["language"]].append(letters(row["text"]))
    return {k: b"".join(dict.fromkeys(v))[:size] for k, v in sorted(found.items())}


class Classifier:
    """Compares the sizes that a text is compressed to with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3):
        self.languages = list(dictionaries)
        self.compressors = []
        for raw in dictionaries.values():
            ready = zstandard.ZstdCompressionDict(raw, zstandard.DICT_TYPE_RAWCONTENT)
            ready.precompute_compress(level)
            options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self.compressors.append(zstandard.ZstdCompressor(level=level, dict_data=ready, **options))

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Language, certainty from 0 to 1, and if the margin is wide enough."""
        data = letters(text)
        if not data or not self.languages:
            return UNKNOWN, 0.0, False
        parts = [data[i : i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in parts), k) for k, c in enumerate(self.compressors))
        best = self.languages[sizes[0][1]]
        if len(sizes) == 1:
            return best, 1.0, True
        saved = sizes[1][0] - sizes[0][0]
        # A saving of n bytes means that the text is 256^n times likelier in the best language.
        return best, 1 / (1 + 256.0 ** -min(saved, 100)), saved > 0 and saved >= MIN_MARGIN * sizes[1][0]


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to each document.

    Texts that are null or have no letter are in language ``und`` and rejected. Equal sizes
    give the first language by name, which is rejected. Columns of ``docs`` named like an
    added one are replaced.
    """
    out = docs.drop("lang_pred", "score", "accepted")
    schema = T.StructType([*out.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches):
        classifier = Classifier(shared.value)
        for batch in slices(batches, text):
            found = [classifier.classify(x or "") for x in batch.column(text).to_pylist()]
            columns = zip(*found) if found else ((), (), ())
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield with_columns(batch, {f.name: pa.array(c, k) for f, c, k in zip(schema.fields[-3:], columns, kinds)})

    return out.mapInArrow(run, schema)
