"""Detect license notices anywhere in a text using only DataFrame operations.

Templates are indexed by the MinHash LSH bands of every run of `RUN_LENGTH` consecutive shingles.
Texts are scanned with sliding windows that overlap enough for each run to fit entirely in one.
That window and run have a Jaccard similarity of at least `RUN_LENGTH / WINDOW`, which determines
the number of bands. A template shorter than a run is compared with windows of exactly its length,
so an occurrence always collides. Each candidate is then verified by counting the template's
shingles in the surrounding text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from wardflow.llm.notices import COMMON_NOTICES, LicenseTemplate
from wardflow.llm.text import evaluate_once, shingle_hash, shingle_hashes, words
from wardflow.operators.skew import prefilter
from wardflow.sources.scratch import materialize, materialize_and_measure

# Matching ignores case, punctuation and line breaks.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
SHINGLE_WORDS = 3

# An edit changes at least two shingles, so a copy with 80% containment has an intact run of four.
RUN_LENGTH = 4
WINDOW_STRIDE = 4
WINDOW = RUN_LENGTH + WINDOW_STRIDE - 1

# Broadcast threshold for the templates and their index, in band keys (tens of megabytes).
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class LicenseScanner:
    """Finds `templates` whose shingle containment in a text region is at least `min_containment`.

    `miss_probability` bounds the chance that an intact run of a template collides in no band.
    Templates with fewer than three words have no shingles and never match.
    """

    templates: Sequence[LicenseTemplate] = COMMON_NOTICES
    min_containment: float = 0.8
    miss_probability: float = 1e-4
    rows_per_band: int = 2

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands needed to satisfy `miss_probability`."""
        collision_probability = (RUN_LENGTH / WINDOW) ** self.rows_per_band
        return math.ceil(
            math.log(self.miss_probability) / math.log(1 - collision_probability)
        )

    def scan(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, sorted `licenses` and `matches` for each distinct (id, text) pair.

        Each match holds the `license`, its `containment`, and zero-based `first_word` and
        `last_word` offsets. Only the best occurrence of each template is kept (the earliest on a
        tie), and it is dropped if an overlapping match has higher containment.

        Texts are scanned in full, and null or empty texts have no matches. Rows are deduplicated,
        and empty input gives empty output. Null ids are preserved, and other columns are ignored.
        """
        rows = docs.select(id_col, text_col, xxhash64(id_col, text_col)).toDF(
            "id", "text", "doc"
        )
        templates_df, run_lengths = self._load_templates(docs.sparkSession)
        has_regions = size("regions") > 0
        retrieved_df, candidate_count = materialize_and_measure(
            self._retrieve(rows, templates_df, run_lengths), count_if(has_regions)
        )
        regions_df = retrieved_df.filter(has_regions).select("doc", "regions")
        texts_df = prefilter(rows, regions_df, ["doc"], candidate_count).dropDuplicates(
            ["doc"]
        )
        matches_df = self._verify(texts_df.join(regions_df, "doc"), templates_df)
        matches = coalesce("matches", array())
        return retrieved_df.join(matches_df, "doc", "left").select(
            col("id").alias(id_col),
            sort_array(array_distinct(matches["license"])).alias("licenses"),
            matches.alias("matches"),
        )

    def _load_templates(self, spark: SparkSession) -> tuple[DataFrame, list[int]]:
        """Return the tokenised templates and the distinct `run` lengths used to index them."""
        literals = array(
            *(struct(lit(name), lit(text)) for name, text in self.templates)
        )
        entries = posexplode(
            literals.cast("array<struct<license: string, text: string>>")
        )
        templates_df = (
            spark.range(0, 1, 1, 1)
            .select(entries.alias("template", "entry"))
            .select(
                "template", "entry.license", _tokens(col("entry.text")).alias("tokens")
            )
            .withColumn(
                "run", least(size("tokens") - (SHINGLE_WORDS - 1), lit(RUN_LENGTH))
            )
            .filter(col("run") > 0)
        )
        templates_df = materialize(templates_df)
        return templates_df, sorted(templates_df.agg(collect_set("run")).first()[0])

    def _retrieve(
        self, rows: DataFrame, templates_df: DataFrame, run_lengths: Sequence[int]
    ) -> DataFrame:
        """Return each document with candidate `regions` where a window collides with a template."""
        seeds = {run: self._seeds(run) for run in {*run_lengths, RUN_LENGTH}}
        template_probes = coalesce(
            *(
                when(col("run") == run, _build_probes([(0, run)], seeds[run]))
                for run in seeds
            )
        )
        last_run_start = size("tokens") - col("run") - (SHINGLE_WORDS - 1)
        # Maximum length in words of an edited copy of the template.
        max_words = (
            ceil(size("tokens") / self.min_containment).cast("int").alias("reach")
        )
        index_df = self._band_keys(
            templates_df, sequence(lit(0), last_run_start), template_probes
        )
        index_df = self._share(index_df.select("key", "template", max_words).distinct())

        text_probes = concat(
            *(_build_probes(_get_covering_spans(run), seeds[run]) for run in seeds)
        )
        tokenised_df = rows.select("id", "doc", _tokens(col("text")).alias("tokens"))
        starts = sequence(lit(0), size("tokens"), lit(WINDOW_STRIDE))
        windows_df = self._band_keys(tokenised_df, starts, text_probes)

        # Bucket nearby collisions into one region. Always keep the first window so that documents
        # without collisions remain in the output.
        start, max_words = col("start"), col("reach")
        region = struct(
            "template",
            greatest(start - start % max_words - max_words, lit(0)).alias("first"),
            (3 * max_words + WINDOW).alias("length"),
        )
        return (
            windows_df.join(index_df, "key", "left")
            .filter(max_words.isNotNull() | (start == 0))
            .select("id", "doc", when(max_words.isNotNull(), region).alias("region"))
            .distinct()
            .groupBy("id", "doc")
            .agg(collect_list("region").alias("regions"))
        )

    def _band_keys(self, rows: DataFrame, starts: Column, probes: Column) -> DataFrame:
        """Compute a band `key` per window `start` and probe by MinHashing the covered shingles.

        Windows and probes are exploded into rows so that the work runs in Spark's generated code.
        """
        shingles = {
            f"shingle_{i}": shingle_hash(col("tokens"), col("start") + i, SHINGLE_WORDS)
            for i in range(WINDOW)
        }

        def minhash(seed: Column) -> Column:
            is_covered = (col("covers").bitwiseAND(1 << i) != 0 for i in range(WINDOW))
            permuted = (xxhash64(col(name).bitwiseXOR(seed)) for name in shingles)
            return least(*map(when, is_covered, permuted))

        band = [minhash(col("seed") + row) for row in range(self.rows_per_band)]
        windows_df = rows.withColumn("start", explode(starts)).withColumns(shingles)
        return windows_df.select("*", inline(probes)).withColumn("key", xxhash64(*band))

    def _verify(self, candidates_df: DataFrame, templates_df: DataFrame) -> DataFrame:
        """Verify candidates by containment and return `matches` for each `doc` that has any."""

        def slice_regions(tokens: Column) -> Column:
            return transform(
                "regions",
                lambda r: r.withField("words", F.slice(tokens, r.first + 1, r.length)),
            )

        template_shingles = array_distinct(
            shingle_hashes(col("tokens"), SHINGLE_WORDS)
        ).alias("wanted")
        shingles = col("shingles")
        shared = col("shared")
        overlap_df = (
            candidates_df.select(
                "doc", inline(evaluate_once(_tokens(col("text")), slice_regions))
            )
            .join(
                self._share(
                    templates_df.select("template", "license", template_shingles)
                ),
                "template",
            )
            .withColumn("shingles", shingle_hashes(col("words"), SHINGLE_WORDS))
            .withColumn("shared", array_intersect(shingles, "wanted"))
        )
        first_offset, last_offset = (
            col("first")
            + array_position(shingles, try_element_at(shared, lit(index)))
            - 1
            for index in (1, -1)
        )
        match = struct(
            first_offset.alias("first_word"),
            (last_offset + SHINGLE_WORDS - 1).alias("last_word"),
            "license",
            (size(shared) / size("wanted")).alias("containment"),
        )
        return (
            overlap_df.groupBy("doc", "template")
            .agg(max_by(match, struct(size(shared), -first_offset)).alias("match"))
            .filter(col("match.containment") >= self.min_containment)
            .groupBy("doc")
            .agg(sort_array(collect_list("match")).alias("matches"))
            .withColumn("matches", _filter_dominated_matches(col("matches")))
        )

    def _seeds(self, run: int) -> list[int]:
        """Return the first hash seed of each band for runs of length `run`."""
        num_bands = self.bands if run == RUN_LENGTH else 1
        return [(run + band) * self.rows_per_band for band in range(num_bands)]

    def _share(self, table: DataFrame) -> DataFrame:
        max_keys = self.bands * sum(
            len(template.text) // 2 + 1 for template in self.templates
        )
        return broadcast(table) if max_keys <= MAX_BROADCAST_KEYS else table


def _tokens(text: Column) -> Column:
    return words(lower(text), TOKEN_PATTERN)


def _get_covering_spans(run: int) -> list[tuple[int, int]]:
    """Return the (offset, length) spans to probe per window so that every run is covered."""
    return (
        [(0, WINDOW)]
        if run == RUN_LENGTH
        else [(offset, run) for offset in range(WINDOW_STRIDE)]
    )


def _build_probes(spans: Sequence[tuple[int, int]], seeds: Sequence[int]) -> Column:
    """Build one probe per span and band, holding a shingle bitmask (`covers`) and a `seed`."""
    probes = (
        f"named_struct('covers', {((1 << length) - 1) << offset}, 'seed', {seed}L)"
        for offset, length in spans
        for seed in seeds
    )
    return expr(f"array({', '.join(probes)})")


def _filter_dominated_matches(matches: Column) -> Column:
    def dominates(other: Column, match: Column) -> Column:
        overlaps = (other.first_word <= match.last_word) & (
            match.first_word <= other.last_word
        )
        return overlaps & (other.containment > match.containment)

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: dominates(other, match))
    )
