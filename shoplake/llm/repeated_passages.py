"""Remove passages that already occur in an earlier document (one with a smaller doc_id).

1. Convert each text to compact windows, each representing the MinHash of a range of passages.
2. Pair each window with the first window in the corpus that has the same MinHash. However many
   documents share a passage, each gets one initial candidate source per hash function.
3. Use an interval join to find passages that collide with one source under enough hash functions,
   and verify them against an excerpt of that source. Where verification fails, also check the
   longer passages they form.
4. A passage can collide under most hash functions yet match none of its candidates, because they
   may be different documents that each contain only part of it. Compare these passages with each
   other by exact content.
5. The initial candidates may be less similar variants or fragments of a passage that has a near
   duplicate in a later document. Retry words that are still unmatched if enough of the surrounding
   shingles occur in earlier documents. Compare them with all earlier documents that share their
   windows' MinHashes and contain a probe shingle (every match must share at least one).

Step 4 guarantees full recall for exact duplicates: if step 3 does not match a passage to its first
occurrence, that occurrence ranks first under too few hash functions, so both reach step 4.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from shoplake.functions.values import evaluate_once, let
from shoplake.llm import documents
from shoplake.llm.compact_windows import CACHE_BATCH_BYTES, MatchConfig
from shoplake.llm.further_sources import find_additional_matches
from shoplake.llm.intervals import covered_length, merge_spans
from shoplake.llm.passage_checks import CHECKED_SCHEMA, check_passages
from shoplake.llm.tasks import map_texts, store
from shoplake.llm.window_collisions import colliding_passages
from shoplake.sources.scratch import run_with_cleanup

# Sources are split into pages to avoid copying a long document in full to every candidate.
_PAGE_WORDS = 512
_TEXT_KEY = ["doc_id", "text_hash"]


def find_repeats(docs: DataFrame, matching: MatchConfig = MatchConfig()) -> DataFrame:
    """Find word spans, at least one passage long, that nearly duplicate an earlier document.

    Returns doc_id, text_hash, the word offsets `start` (inclusive) and `end` (exclusive),
    `source_id`, `source_start`, `source_end` and `similarity`. If `as_whole` is true, the
    similarity applies to the entire span. Otherwise it is the minimum over the span's
    minimum-length passages, all of which match. Spans within a text may overlap.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a passage has no
    repeats. Repeats within a document or between rows with the same ID are ignored, as are rows
    with a null ID. Rows that share an ID are each verified using their own text.
    """
    texts = docs.select(
        documents.doc_id(), documents.text_hash(), documents.valid_text()
    )
    texts = texts.filter(isnotnull("doc_id"))
    return run_with_cleanup(docs.sparkSession, partial(_find_matches, texts, matching))


def report_repeats(docs: DataFrame, matching: MatchConfig = MatchConfig()) -> DataFrame:
    """Return one row per input row with its repeated spans and deduplicated text.

    The columns are doc_id, `has_repeats` (the row repeats another document, or its ID is the source
    of a repeat), `n_removed_words`, the merged `spans` of removed words, `source_ids`, and `text`.
    """
    repeats = find_repeats(docs, matching)
    sources = repeats.select(
        col("source_id").alias("doc_id"), lit(True).alias("is_source")
    )
    spans = coalesce("spans", array())
    return (
        docs.select(documents.doc_id(), documents.text_hash(), "text")
        .join(_group_repeats_by_text(repeats), _TEXT_KEY, "left")
        .join(documents.broadcast_if_small(sources.distinct()), "doc_id", "left")
        .select(
            "doc_id",
            (isnotnull("spans") | isnotnull("is_source")).alias("has_repeats"),
            covered_length(spans).alias("n_removed_words"),
            spans.alias("spans"),
            coalesce("source_ids", array()).alias("source_ids"),
            _remove_spans(col("text"), col("spans")).alias("text"),
        )
    )


def remove_repeats(docs: DataFrame, matching: MatchConfig = MatchConfig()) -> DataFrame:
    """Remove repeated passages from `text`, including each removed word's trailing whitespace.

    The first document containing a passage keeps it. Rows that lose all their words are dropped.
    Rows without repeats, including those with null text, are unchanged even if another row with the
    same ID is modified. If an `n_chars` column exists, it is recomputed for modified texts.
    """
    deduped_text = _remove_spans(col("row.text"), col("spans"))
    is_unchanged = isnull("spans")
    updated = col("row").withField("text", col("rest"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length("rest").cast(docs.schema["n_chars"].dataType)
        )
    rows = docs.select(
        documents.doc_id(), documents.text_hash(), struct("*").alias("row")
    )
    with_spans = rows.join(
        _group_repeats_by_text(find_repeats(docs, matching)), _TEXT_KEY, "left"
    )
    return (
        evaluate_once(with_spans, "rest", deduped_text)
        .filter(is_unchanged | (col("rest") != ""))
        .select(when(is_unchanged, col("row")).otherwise(updated).alias("row"))
        .select("row.*")
    )


def _find_matches(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    checked = run_with_cleanup(
        texts.sparkSession, partial(_verify_initial_candidates, texts, matching)
    )
    verified = checked.select(*_TEXT_KEY, inline("matches"))
    unresolved = checked.select(*_TEXT_KEY, inline("unsettled"))
    exact_matches = store(_find_exact_repeats(unresolved, matching), "verbatim")
    removed_spans = coalesce("spans", array()).alias("cut")
    with_spans = checked.join(_group_repeats_by_text(exact_matches), _TEXT_KEY, "left")
    additional = find_additional_matches(
        with_spans.select(*_TEXT_KEY, removed_spans, inline("regions")), matching
    )
    return store(verified.unionByName(exact_matches).unionByName(additional), "repeats")


def _verify_initial_candidates(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    find_collisions = partial(
        colliding_passages, _cast_text_to_binary(texts.drop("text_hash")), matching
    )
    ranges = run_with_cleanup(texts.sparkSession, find_collisions)
    candidates = ranges.filter("source_id IS NOT NULL")
    unpaired = ranges.filter("source_id IS NULL")
    return _verify_candidates(
        texts, _with_excerpts(candidates, texts, matching), unpaired, matching
    )


def _cast_text_to_binary(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", col("text").cast("binary"))


def _with_excerpts(
    candidates: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Split candidates at source page boundaries and attach the source excerpt for each part."""
    left_pad = matching.shingle_words
    right_pad = matching.passage_words + matching.shingle_words
    page, shift = col("page"), col("shift")

    def page_start(page_number: Column) -> Column:
        return greatest(lit(0), page_number * _PAGE_WORDS - left_pad)

    def page_index(position: Column) -> Column:
        return floor(greatest(lit(0), position) / _PAGE_WORDS).cast("int")

    def paginate(words: Column) -> Column:
        padded_size = left_pad + _PAGE_WORDS + right_pad
        return transform(
            sequence(lit(0), page_index(size(words))),
            lambda i: array_join(F.slice(words, page_start(i) + 1, padded_size), " "),
        )

    def page_prefix(position: Column) -> Column:
        n_words = position - page_start(page)
        words = call_function("substring_index", col("page_text"), lit(" "), n_words)
        return words.cast("binary")

    sources = documents.broadcast_if_small(candidates.select("source_id").distinct())
    exploded_pages = posexplode(
        let(documents.split_on_whitespace(col("text")), paginate)
    )
    pages = (
        texts.withColumnRenamed("doc_id", "source_id")
        .join(sources, "source_id", "left_semi")
        .select("source_id", "text_hash", exploded_pages)
        .toDF("source_id", "source_hash", "page", "page_text")
    )
    page_range = sequence(
        page_index(col("start") + shift), page_index(col("end") - 1 + shift)
    )
    clipped_bounds = {
        "start": greatest("start", page * _PAGE_WORDS - shift),
        "end": least("end", (page + 1) * _PAGE_WORDS - shift),
    }
    excerpt_start = greatest(lit(0), col("start") + shift - left_pad)
    excerpt = substr(
        page_prefix(col("end") + shift + right_pad),
        length(page_prefix(excerpt_start)) + 1,
    )
    return (
        candidates.withColumn("page", explode(page_range))
        .withColumns(clipped_bounds)
        .filter(col("start") < col("end"))
        .join(pages, ["source_id", "page"])
        .withColumns({"excerpt_start": excerpt_start, "excerpt": excerpt})
        .drop("page", "page_text")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, unpaired: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Join each text to its candidates and verify them. Candidate size is linear in text size."""
    is_candidate = isnotnull("source_id")
    candidate = struct(*candidates.drop("doc_id", "is_region").columns)
    is_region = col("is_region")
    span = struct("start", "end")
    grouped = (
        candidates.unionByName(unpaired, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            collect_list(when(is_candidate, candidate)).alias("candidates"),
            collect_list(when(~is_region, span)).alias("suspects"),
            collect_list(when(is_region, span)).alias("regions"),
        )
    )
    grouped = store(grouped, "excerpts")
    texts_to_check = texts.join(
        documents.broadcast_if_small(grouped.select("doc_id")), "doc_id", "left_semi"
    )
    joined = _cast_text_to_binary(texts_to_check).join(grouped, "doc_id")
    check = partial(check_passages, matching=matching)
    return store(map_texts(joined, check, CHECKED_SCHEMA, CACHE_BATCH_BYTES), "checked")


def _find_exact_repeats(passages: DataFrame, matching: MatchConfig) -> DataFrame:
    content_key = ["first_shingle", "all_shingles"]
    first_occurrences = (
        passages.groupBy(*content_key)
        .agg(
            F.min(struct("doc_id", "start")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .filter(col("first.doc_id") < col("last_id"))
    )
    # Materialize the aggregate first; otherwise AQE cannot split the join's skewed partitions.
    repeated = (
        passages.join(store(first_occurrences, "firsts"), content_key)
        .filter(col("doc_id") > col("first.doc_id"))
        .select(
            *_TEXT_KEY,
            col("first.doc_id").alias("source_id"),
            (col("first.start") - col("start")).alias("shift"),
            "start",
            (col("start") + matching.passage_words).alias("end"),
        )
    )
    match_cols = {
        f"source_{bound}": col(bound) + col("shift") for bound in ("start", "end")
    }
    match_cols |= {"similarity": lit(1.0), "as_whole": lit(False)}
    return _merge_overlapping_passages(repeated).withColumns(match_cols).drop("shift")


def _merge_overlapping_passages(passages: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping equal-length passages that share a source and shift."""
    window = Window.partitionBy(*_TEXT_KEY, "source_id", "shift")
    start_window = window.orderBy("start")
    boundary_window = window.orderBy("start", "is_last")
    boundary_flags = {
        "is_first": coalesce(lag("end").over(start_window) < col("start"), lit(True)),
        "is_last": coalesce(col("end") < lead("start").over(start_window), lit(True)),
    }
    end = when(col("is_last"), col("end")).otherwise(lead("end").over(boundary_window))
    return (
        passages.withColumns(boundary_flags)
        .filter("is_first OR is_last")
        .withColumn("end", end)
        .filter("is_first")
        .drop(*boundary_flags)
    )


def _group_repeats_by_text(repeats: DataFrame) -> DataFrame:
    merged = repeats.groupBy(*_TEXT_KEY).agg(
        merge_spans(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )
    return documents.broadcast_if_small(
        merged, entries="size(spans) + size(source_ids)"
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining(words: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans["end"].cast("array<int>"), 0),
            array_append(spans["start"].cast("array<int>"), size(words)),
            lambda start, end: F.slice(words, start + 1, greatest(lit(0), end - start)),
        )
        return array_join(flatten(gaps), "")

    words_with_whitespace = regexp_extract_all(text, lit(r"\s*+\S+\s*"), 0)
    return when(isnull(spans), text).otherwise(
        let(words_with_whitespace, concat_remaining)
    )
