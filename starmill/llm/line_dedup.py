"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are within edit distance ``k`` only if deleting up to ``k`` characters from each can make
them equal. Each distinct line therefore emits its deletion variants as hashed join keys, and the
edit distance of every candidate pair from the join is then verified.

Two optimisations reduce the cost without losing any matches:

* Lines that produce a variant by deleting at the same positions are interchangeable as matches, so
  a line is joined only to the earliest of them and a hot key never causes an all-pairs join.
* A single edit leaves the surrounding text unchanged, so the deletion neighbourhood is searched
  from coarse to fine: whole windows are deleted first, and characters only within a window whose
  context is shared by another line. Variants that cannot match another line are never generated.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.corpus import (
    freeing_shuffles,
    checkpoint_and_cleanup,
    checkpoint_with_metric,
    select_texts,
    join_texts,
)
from starmill.llm.ordering import with_group_totals
from starmill.operators.joins import lookup_join
from starmill.scratch import new_scratch_path, scratch_scope

# The minimum window width in characters, and the factor by which windows shrink on each pass.
_WINDOW_SIZE = 16

# Half-line lengths are rounded down to a multiple of this, so lines one edit apart usually split
# at the same offset.
_HALF_STEP = 8

# Columns that identify a line and define its order in the corpus.
_LINE_REF_COLUMNS = ("doc_id", "line_no", "digest")


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds and numbered from 0. A line is removed if an earlier line, ordered
    by id and then line number, is within ``max_edits`` character edits of it, even if that line is
    also removed. Blank lines are always kept, and exact duplicates are detected by a 128-bit
    digest. Rows with the same id get the same result if their texts are equal; otherwise ties on
    line number are broken by digest.

    With one edit, lines of any length are cheap to process. With more, every line emits about
    ``length ** max_edits`` variants, which suits short lines such as titles or menu entries.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    spark = docs.sparkSession
    path = new_scratch_path(spark, "marks")
    with scratch_scope(spark), freeing_shuffles(spark):
        duplicates = _find_duplicate_lines(docs, max_edits).groupBy("doc_id")
        duplicates = duplicates.agg(
            F.collect_set(F.struct("line_no", "digest")).alias("marks")
        )
        duplicates.write.parquet(path)
    duplicates = spark.read.schema(duplicates.schema).parquet(path)

    split_docs = (
        select_texts(docs)
        .join(duplicates, "doc_id", "left")
        .withColumn("lines", F.split("text", "\n"))
    )
    matching_marks = F.filter(
        "marks", lambda mark: _digest(F.get("lines", mark.line_no)) == mark.digest
    )
    removed_line_nos = F.coalesce(
        F.array_sort(matching_marks.getField("line_no")), F.array()
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    return split_docs.withColumn("removed_lines", removed_line_nos).select(
        "doc_id",
        F.array_join(
            F.transform(retained_line_nos, lambda n: F.get("lines", n)), "\n"
        ).alias("text"),
        F.size("lines").alias("n_lines"),
        "removed_lines",
    )


def _find_duplicate_lines(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``doc_id``, ``line_no`` and ``digest`` of lines that match an earlier line."""
    lines = _explode_lines(select_texts(docs)).withColumn("length", F.length("line"))
    contexts = F.array(*(context for context, _ in _half_line_windows()))
    lines = checkpoint_and_cleanup(
        lines.select(*_LINE_REF_COLUMNS, contexts.alias("contexts")), "lines"
    )
    earliest = F.min(F.struct("doc_id", "line_no", "contexts")).alias("first")
    distinct_lines = lines.groupBy("digest").agg(earliest, F.count("*").alias("uses"))
    distinct_lines = checkpoint_and_cleanup(
        distinct_lines.select("digest", "first.*", "uses"), "distinct-lines"
    )

    position = F.struct("doc_id", "line_no")
    repeated_lines = distinct_lines.filter("uses > 1").select(
        "digest", position.alias("first")
    )
    occurrences = lookup_join(
        lines.select(*_LINE_REF_COLUMNS), repeated_lines, ["digest"], "inner"
    )
    exact_duplicates = occurrences.filter(position > F.col("first")).select(
        *_LINE_REF_COLUMNS
    )
    first_occurrences = distinct_lines.select(
        F.struct(*_LINE_REF_COLUMNS).alias("place"), "contexts"
    )
    if max_edits == 0:
        return exact_duplicates
    if max_edits == 1:
        cores = _find_candidate_cores(docs, first_occurrences)
    else:
        cores = _join_line_text(docs, first_occurrences).selectExpr(
            "place", "0L AS context", "line AS core"
        )
    return exact_duplicates.unionByName(
        _join_edit_variants(cores, max_edits).select("place.*")
    )


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(line))


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its ``line_no`` and ``digest``."""
    lines = texts.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "digest", _digest(F.col("line"))
    )


def _join_line_text(docs: DataFrame, line_refs: DataFrame) -> DataFrame:
    """Add the text of the ``line`` that each ``place`` in ``line_refs`` refers to."""
    refs_by_doc = line_refs.groupBy("place.doc_id").agg(
        F.collect_list(F.struct("*")).alias("wanted")
    )
    joined = join_texts(checkpoint_and_cleanup(refs_by_doc, "wanted-lines"), docs)
    # Use a generator to split the text once; a projection would recompute it for every reference.
    split_docs = joined.select(
        "wanted", F.explode(F.array(F.split("text", "\n"))).alias("lines")
    )
    refs_with_text = F.transform(
        "wanted", lambda ref: ref.withField("line", F.get("lines", ref.place.line_no))
    )
    return split_docs.select(F.inline(refs_with_text)).filter(
        _digest(F.col("line")) == F.col("place.digest")
    )


def _find_candidate_cores(docs: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Find the short windows in which a line may differ from another line by one edit.

    ``core`` is the text inside the window, and ``context`` is a hash of the rest of the line.
    """
    half_contexts = first_occurrences.select(
        "place", F.explode("contexts").alias("context")
    ).dropna()
    candidates = _join_line_text(
        docs, _filter_repeated_keys(half_contexts, "context")
    ).withColumn("length", F.length("line"))
    core = F.coalesce(
        *(
            F.when(context == F.col("context"), core)
            for context, core in _half_line_windows()
        )
    )
    cores = candidates.select("place", "context", core.alias("core"))
    cores, max_length = checkpoint_with_metric(cores, "halves", F.max(F.length("core")))
    for width in (
        _WINDOW_SIZE**power
        for power in range(7, 0, -1)
        if 2 * _WINDOW_SIZE**power <= max_length
    ):
        cores = checkpoint_and_cleanup(
            _filter_repeated_keys(_explode_windows(cores, width), "context"), "cores"
        )
    return cores


def _filter_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    return with_group_totals(df, key, uses=F.count("*")).filter("uses > 1").drop("uses")


def _split_context_and_core(
    text_col: str, context: Column, prefix_len: Column, suffix_len: Column
) -> tuple[Column, Column]:
    """Hash the text's prefix and suffix into the context, and return it with the remaining core."""
    new_context = F.xxhash64(
        context,
        prefix_len,
        suffix_len,
        F.left(text_col, prefix_len),
        F.right(text_col, suffix_len),
    )
    return new_context, F.substring(
        text_col, prefix_len + 1, F.col("length") - prefix_len - suffix_len
    )


def _window_counts(width: int) -> list[Column]:
    """Return how many windows of ``width`` fit in a text, and in a match one character shorter."""
    return [
        F.expr(f"int({length} div {width})") for length in ("length", "(length - 1)")
    ]


def _half_line_windows() -> Iterator[tuple[Column, Column]]:
    """Yield (context, core) with either half of a line as context. Repeats get a null context."""
    full_steps, shorter_steps = _window_counts(2 * _HALF_STEP)
    for steps, is_new in (
        (full_steps, F.lit(True)),
        (shorter_steps, shorter_steps != full_steps),
    ):
        half_len, zero = steps * _HALF_STEP, F.lit(0)
        for affix_lens, is_needed in (
            ((half_len, zero), is_new),
            ((zero, half_len), is_new & (steps > 0)),
        ):
            context, core = _split_context_and_core("line", zero, *affix_lens)
            yield F.when(is_needed, context), core


def _explode_windows(cores: DataFrame, width: int) -> DataFrame:
    """Return one row per window that can be deleted. Any single edit of a core falls inside one."""
    counts = F.array_distinct(
        F.array(*(F.greatest(n, F.lit(1)) for n in _window_counts(width)))
    )
    exploded = cores.withColumn("length", F.length("core")).withColumn(
        "n", F.explode(counts)
    )
    exploded = exploded.withColumn("i", F.explode(F.sequence(F.lit(1), "n")))
    prefix_len = (F.col("i") - 1) * width
    suffix_len = (F.col("n") - F.col("i")) * width
    context_and_core = _split_context_and_core(
        "core", F.col("context"), prefix_len, suffix_len
    )
    return exploded.select("place", *context_and_core).toDF("place", "context", "core")


def _join_edit_variants(cores: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each core within ``max_edits`` of an earlier one in its context."""
    # ``cuts`` holds the positions in the variant where characters were deleted, in ascending order.
    frontier = cores.selectExpr(
        "*", "core AS variant", "cast(array() AS array<int>) AS cuts"
    )
    variants = frontier
    for _ in range(max_edits):
        start_pos = F.coalesce(F.array_max("cuts"), F.lit(1))
        expandable = frontier.filter(start_pos <= F.length("variant"))
        frontier = expandable.withColumn(
            "cut", F.explode(F.sequence(start_pos, F.length("variant")))
        )
        frontier = frontier.select(
            *cores.columns,
            F.overlay("variant", F.lit(""), "cut", 1).alias("variant"),
            F.array_append("cuts", F.col("cut")).alias("cuts"),
        )
        variants = variants.unionByName(frontier)
    join_key = F.xxhash64("context", "variant").alias("key")
    variants = checkpoint_and_cleanup(
        _filter_repeated_keys(
            variants.select("place", "core", "cuts", join_key), "key"
        ),
        "variants",
    )

    representatives = variants.groupBy("key", "cuts").agg(
        F.min(F.struct("place", "core")).alias("leader")
    )
    candidate_pairs = lookup_join(
        variants, representatives.drop("cuts"), ["key"], "inner", row_id="place"
    )
    within_max_edits = F.levenshtein("core", "leader.core", max_edits) >= 0
    return candidate_pairs.filter(
        (F.col("leader.place") < F.col("place")) & within_max_edits
    ).select("place")
