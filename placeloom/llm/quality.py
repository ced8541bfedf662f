"""Quality rules: two fixed ones, and outliers among a document's peers. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.llm.frames import WHITE_SPACE, let, materialize, sanitize_text
from placeloom.llm.mcd import RobustEstimates, chi_square_quantile
from placeloom.operators.skew import join_group_summary, lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

_SYMBOL = "[#*$%&|<>]"
_REPORTED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# At this many words, half of a document's deviation is put down to chance. Shorter texts scatter
# more than their peers without being any worse.
_CHANCE_WORDS = 100


def text_statistics(docs: DataFrame) -> DataFrame:
    """A row per input row: `doc_id`, `lang`, `source` and counts, which are 0 for a null text.

    Words are separated by ASCII white space, and `word_chars` counts their code points.
    `n_dup_lines` counts lines with a word that equal an earlier line. `n_repeat_words` counts the
    words in windows of eight that occur twice or more, the first occurrence included.
    """
    text = F.col("text")

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            F.size(F.array_distinct(words)).alias("n_distinct_words"),
            let(_window_hashes(words), _count_repeated_words).alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        repeated = F.size(lines) - F.size(F.array_distinct(lines))
        return F.struct(F.size(lines).alias("n_lines"), repeated.alias("n_dup_lines"))

    lines = F.filter(
        F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(WHITE_SPACE)) != ""
    )
    counted = docs.select(
        "doc_id", "lang", "source", sanitize_text().alias("text")
    ).select(
        F.struct("doc_id", "lang", "source").alias("document"),
        let(F.array_remove(F.split(text, r"\s"), ""), of_words).alias("words"),
        let(lines, of_lines).alias("lines"),
        F.struct(
            F.regexp_count(text, F.lit(_SYMBOL)).alias("n_symbols"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
            F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")).alias("n_non_letters"),
        ).alias("characters"),
    )
    flat = counted.select("document.*", "words.*", "lines.*", "characters.*")
    return flat.withColumns(
        {name: F.col(name).cast("bigint") for name in flat.columns[3:]}
    )


def evaluate_quality(
    docs: DataFrame, level: float = 0.9999, min_peers: int = 50
) -> DataFrame:
    """A row per input row: `doc_id`, its main counts, `base_failed`, `kept` and `distance`.

    `base_failed` marks texts of fewer than 20 words, such as null ones, or with over 30 percent in
    repeated windows. The others are compared with their peers: those of their language and source,
    where null is a value like any other. Sources with fewer than `min_peers` in a language are
    pooled. Documents with equal statistics count as one peer, so copies can't set the norm.

    `distance` is the squared Mahalanobis distance from the peers' minimum covariance determinant
    estimate, discounted for short texts. A document is `kept` unless it failed or lies beyond the
    chi-square quantile at `level`. With too few peers even in the pool, `distance` is null and
    only the fixed rules apply. No other input column is returned, so that no text is shuffled.
    """
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    coordinates, floors = zip(*_quality_features(), strict=True)
    measured = text_statistics(docs).select(
        "doc_id",
        *_REPORTED_COLUMNS,
        failed.alias("base_failed"),
        F.when(~failed, F.array(*coordinates)).alias("x"),
        F.xxhash64(F.isnull("lang"), "lang", "source", F.lit("own")).alias("own"),
        F.xxhash64("lang").alias("pool"),
    )
    measured = materialize(measured, "text-statistics")
    points = materialize(_build_peer_groups(measured, min_peers), "quality-peers")
    estimates = RobustEstimates(points.select("group", "x"), floors)

    groups = materialize(points.select("own", "group").distinct(), "quality-groups")
    grouped = lookup_join(
        measured,
        groups,
        ["own"],
        spread_by="doc_id",
        how="left",
        lookup_rows=groups.count(),
    )
    distance = F.round(F.col("distance") * n_words / (n_words + _CHANCE_WORDS), 2)
    is_outlier = F.coalesce(
        distance > chi_square_quantile(level, len(floors)), F.lit(False)
    )
    kept = ~F.col("base_failed") & ~is_outlier
    return estimates.with_distances(grouped, spread_by="doc_id").select(
        "doc_id",
        *_REPORTED_COLUMNS,
        "base_failed",
        kept.alias("kept"),
        distance.alias("distance"),
    )


def _quality_features() -> list[tuple[Column, float]]:
    """The statistics, transformed to be roughly normal, each with the least scatter to assume."""
    words = F.col("n_words")
    characters = F.col("word_chars")
    return [
        (F.log(characters / words), 0.04),
        (F.log("n_distinct_words") / F.log(words), 0.02),
        (F.sqrt(F.col("n_symbols") / characters), 0.02),
        (F.sqrt(F.col("n_capitals") / characters), 0.02),
        (F.sqrt(F.col("n_non_letters") / characters), 0.03),
        (F.col("n_dup_lines") / F.col("n_lines"), 0.08),
    ]


def _build_peer_groups(measured: DataFrame, min_peers: int) -> DataFrame:
    """The distinct points `x` of each `own` language and source, with the `group` they fit."""
    points = (
        measured.filter(~F.col("base_failed")).select("own", "pool", "x").distinct()
    )
    peers = F.count("*").alias("peers")
    enough = F.col("peers") >= min_peers
    group = F.when(enough, F.col("own")).otherwise(F.col("pool")).alias("group")
    grouped = join_group_summary(points, "own", peers, spread_by="x").select(
        "own", group, "x"
    )
    return join_group_summary(
        grouped, "group", peers, spread_by="x", having=enough
    ).drop("peers")


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each run of `WINDOW_WORDS` words."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))
    return F.transform(
        firsts, lambda _, at: F.xxhash64(F.slice(words, at + 1, WINDOW_WORDS))
    )


def _count_repeated_words(windows: Column) -> Column:
    """The number of words that the repeated windows cover, in time n log n."""

    def repeated_starts(ordered: Column) -> Column:
        def start_if_repeated(window: Column, at: Column) -> Column:
            neighbours = (F.get(ordered, at + step)["hash"] for step in (-1, 1))
            return F.when(window["hash"].isin(*neighbours), window["start"])

        return F.sort_array(F.array_compact(F.transform(ordered, start_if_repeated)))

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, words: total + words)

    numbered = F.transform(
        windows, lambda h, at: F.struct(h.alias("hash"), at.alias("start"))
    )
    count = let(let(F.sort_array(numbered), repeated_starts), covered)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        count
    )
