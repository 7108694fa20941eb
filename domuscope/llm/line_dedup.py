"""Deletes runs of lines that the corpus has had before, by winnowing. It uses built-in functions only.

Of every ``min_lines`` consecutive line hashes the smallest is a fingerprint, so two copies of a run of that length
are certain to share one (Schleimer et al., "Winnowing", 2003). Only positions whose fingerprint recurs go on.

A fingerprint may recur in millions of places, so matches are not extended pair by pair. Each position is extended
over the lines before and after it, into the stretches that selected it, and is matched with the earliest
position that extends alike. Fingerprints lie at most ``min_lines`` apart, so these extensions overlap and join
up into the whole run.

A line may be a whole paragraph, so a run that fills no window can still be a long repeat. Such runs are compared
directly if they have many words, or are all that a text has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope.llm.execution import stored, stores_result
from domuscope.llm.rows import left_join_by_key, row_key
from domuscope.llm.sequences import merge_spans, spans_or_empty, total_span_length

# Thai, Lao, kana and Han, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"฀-໿぀-ヿ㐀-鿿"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
) -> DataFrame:
    """``docs`` without the runs of lines that start earlier too: under a smaller id, or higher up.

    A run counts if it has ``min_lines`` lines or ``min_words`` words; in a script without spaces, each character
    is a word. A text of fewer lines also goes if an earlier text has just the same lines. Other short repeats,
    such as headings and greetings, stay.

    Lines end at line feeds and are compared without outer spaces, tabs and carriage returns. Blank lines do not
    count, and go only from within a run. Every row stays. It gains ``removed``, the spans of line numbers (from
    0, end exclusive), and ``n_removed_lines``; these replace columns of the same name.

    A null text stays null, and one without lines is left as it is, like any row without an id. Texts of any
    length are processed whole. Repeated rows count as one and get the same result; different texts under one
    id take turns in the order of their hashes. No rows give no rows.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    key = row_key(id_col, text_col)
    text = F.col(text_col)
    hashed = docs.filter(F.col(id_col).isNotNull()).select(
        key.alias("key"), _hash_lines(text).alias("lines")
    )
    marked = left_join_by_key(
        docs,
        key,
        _find_duplicate_runs(hashed, min_lines, min_words).withColumnRenamed(
            "spans", "removed"
        ),
    )
    shortened = F.when(F.col("removed").isNull(), text).otherwise(
        _remove_line_spans(text, F.col("removed"))
    )
    result = marked.withColumns(
        {text_col: shortened, "removed": spans_or_empty("removed")}
    )
    return result.withColumn("n_removed_lines", total_span_length("removed"))


def _hash_lines(text: Column) -> Column:
    """The ``number``, ``hash`` and count of ``words`` of each line that is not blank."""

    def hashed(line: Column, number: Column) -> Column:
        content = F.btrim(line, F.lit(" \t\r"))
        words = F.regexp_count(line, F.lit(_WORD_PATTERN))
        return F.struct(
            number.alias("number"),
            F.xxhash64(content).alias("hash"),
            words.alias("words"),
        )

    return F.filter(
        F.transform(F.split(text, "\n"), hashed),
        lambda line: line["hash"] != F.xxhash64(F.lit("")),
    )


def _window_starts(lines: Column, width: Column | int) -> Column:
    return F.sequence(F.lit(1), F.size(lines) - width + 1)


def _winnow(hashed: DataFrame, width: int) -> DataFrame:
    """A row for each selected position: its ``fingerprint`` and the lines ``around`` it that a window can reach."""
    lines = F.col("lines")

    def lowest(start: Column) -> Column:
        window = F.slice(lines, start, width)["hash"]
        return start + F.array_position(window, F.array_min(window)).cast("int") - 1

    def selected(position: Column) -> Column:
        first = F.greatest(position - width + 1, F.lit(1))
        around = F.slice(lines, first, position + width - first)
        return F.struct(
            F.element_at(lines, position)["hash"].alias("fingerprint"),
            around.alias("around"),
        )

    positions = F.array_distinct(F.transform(_window_starts(lines, width), lowest))
    return hashed.filter(F.size(lines) >= width).select(
        "key", F.inline(F.transform(positions, selected))
    )


def _expand_to_windows(positions: DataFrame, width: int) -> DataFrame:
    """The stretches of ``width`` lines around each position that have its fingerprint as their minimum."""
    around = F.col("around")
    stretch = F.col("stretch")
    stretches = F.transform(
        _window_starts(around, width), lambda start: F.slice(around, start, width)
    )
    return (
        positions.select("key", "fingerprint", F.explode(stretches).alias("stretch"))
        .filter(F.array_min(stretch["hash"]) == F.col("fingerprint"))
        .select(
            "key",
            stretch["hash"].alias("hashes"),
            stretch[0]["number"].alias("start"),
            (stretch[width - 1]["number"] + 1).alias("end"),
        )
    )


def _find_short_runs(hashed: DataFrame, width: int, min_words: int) -> DataFrame:
    """The stretches of fewer than ``width`` lines that have ``min_words`` words, or are a whole text."""
    lines = F.col("lines")

    def of_length(length: Column) -> Column:
        return F.transform(
            _window_starts(lines, length), lambda start: F.slice(lines, start, length)
        )

    def counts(run: Column) -> Column:
        words = F.aggregate(run["words"], F.lit(0), lambda total, more: total + more)
        return (words >= min_words) | (F.size(run) == F.size(lines))

    def placed(run: Column) -> Column:
        end = F.element_at(run, -1)["number"] + 1
        return F.struct(
            run["hash"].alias("hashes"),
            run[0]["number"].alias("start"),
            end.alias("end"),
        )

    longest = F.least(F.size(lines), F.lit(width - 1))
    runs = F.flatten(F.transform(F.sequence(F.lit(1), longest), of_length))
    return hashed.filter(longest > 0).select(
        "key", F.inline(F.transform(F.filter(runs, counts), placed))
    )


@stores_result
def _find_duplicate_runs(hashed: DataFrame, width: int, min_words: int) -> DataFrame:
    hashed = stored(hashed)
    positions = _winnow(hashed, width)
    recurring = stored(
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    stretches = stored(
        _expand_to_windows(positions.join(recurring, "fingerprint"), width)
    )
    short_runs = stored(_find_short_runs(hashed, width, min_words))
    return merge_spans(
        _find_duplicate_occurrences(stretches).unionByName(
            _find_duplicate_occurrences(short_runs)
        )
    )


def _find_duplicate_occurrences(stretches: DataFrame) -> DataFrame:
    place = F.struct("key", "start")
    origins = stretches.groupBy("hashes").agg(
        F.min(place).alias("origin"), F.count("*").alias("copies")
    )
    later = stretches.join(stored(origins.filter("copies > 1")), "hashes").filter(
        place > F.col("origin")
    )
    return later.select("key", "start", "end")


def _remove_line_spans(text: Column, spans: Column) -> Column:
    def between_spans(lines: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(lines))
        kept = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(kept), "\n")

    # As the only element of an array, the text is split once rather than once per span.
    return F.transform(F.array(F.split(text, "\n")), between_spans)[0]
