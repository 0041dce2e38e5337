"""Licence detection with sparse TF-IDF cosine similarity, using only built-in Spark functions.

Each text is split into passages: lines, paragraphs and sliding word windows. Each passage becomes a
sparse vector of unigrams and bigrams and is scored against the templates with a join on terms.
Passages that provably cannot match are pruned first. A file without its own licence inherits from
the licence file in its nearest ancestor folder.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log,
    log2,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from loadloom.llm.expressions import let
from loadloom.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from loadloom.operators.lanes import lookup
from loadloom.sources.storage import materialize

MIN_SIMILARITY = 0.6
# Licence reported for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"
# Template terms are broadcast, so the total template size is capped.
MAX_TEMPLATE_CHARS = 20_000_000

# Sample size for estimating term frequencies. Affects performance only, not results.
_SAMPLE_FILES = 500
_SAMPLE_CHARS = 4_000
# Sliding windows are 8, 16, 32 or more words wide, with a stride of a quarter of their width.
_MIN_WINDOW_WIDTH = 8
_STEPS = 4

_LICENCE_FILE = r"(?i)(^|/)((un)?licen[cs]es?|copying)([-_][a-z0-9-]+(\.[0-9]+)?)?(\.(txt|md|rst|lesser|lib))?$"
# A line containing only whitespace and comment markers ends a paragraph.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;%-]*+\n"
_FILE_KEYS = ["doc_id", "path"]
_TEXT_COLUMNS = [*_FILE_KEYS, "content", "capitals"]


def scan_licences(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each ``doc_id`` and ``path`` from its ``text`` or ancestor folders.

    Returns both keys, ``licence``, ``similarity``, ``declared_in`` (the declaring file's path) and
    ``origin`` ('licence_file', 'header' or 'inherited'). The last four are null if no licence is
    found. The most similar template is chosen, with ties broken by licence name; "all rights
    reserved" is only a fallback. An unrecognised licence file still overrides those in ancestor
    folders. Outside licence files, an acronym-only match must be uppercase, so that the German
    word "mit" does not match MIT.

    Null or empty text matches no template, and a file without a path inherits no licence. Rows with
    the same id and path, including nulls, are treated as one file. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    is_licence_file = coalesce(col("path").rlike(_LICENCE_FILE), lit(False))
    fallback = when(is_licence_file, _match_struct(2, lit(None), lit(UNRECOGNISED)))
    postings = _build_postings(files.sparkSession, templates)
    anchors = _select_anchor_terms(postings, _sample_term_counts(files), min_similarity)
    is_anchor = _make_term_predicate(set().union(*anchors.values()))
    in_vocab = _make_term_predicate(
        term for (term,) in postings.select("term").collect()
    )
    acronyms = _extract_acronyms(templates)
    allowed_acronyms = F.filter(
        acronyms, lambda word: is_licence_file | col("text").contains(word)
    )
    texts = files.select(*_FILE_KEYS, "text", allowed_acronyms.alias("capitals"))
    candidates = _repartition_by_text(
        texts.filter(_array_exists(terms(col("text")), is_anchor))
    )
    passages = _extract_passages(candidates, is_licence_file, is_anchor, in_vocab)
    matches = _match_templates(
        passages, postings, acronyms, min_similarity
    ).unionByName(
        _match_templates(
            _extract_windows(candidates, anchors), postings, acronyms, min_similarity
        )
    )
    rank = (col("licence") == ALL_RIGHTS_RESERVED).cast("int")
    ranked_matches = matches.select(
        *_FILE_KEYS, _match_struct(rank, col("similarity"), col("licence")).alias("own")
    )
    folder_parts = F.filter(
        split(regexp_replace("path", "[^/]*+$", ""), "/"), lambda x: x != ""
    )
    scanned = materialize(
        ranked_matches.unionByName(files.select(*_FILE_KEYS, fallback.alias("own")))
        .groupBy(*_FILE_KEYS)
        .agg(F.min("own").alias("own"))
        .withColumn("folder", array_join(folder_parts, "/"))
    )

    folder_licences = _resolve_folder_licences(scanned, scanned.filter(is_licence_file))
    resolved_match = coalesce("own", "above")
    origin = (
        when(is_licence_file, "licence_file")
        .when(col("own").isNotNull(), "header")
        .when(col("above").isNotNull(), "inherited")
    )
    return lookup(scanned, folder_licences, "folder", spread_by="doc_id").select(
        *_FILE_KEYS,
        resolved_match["licence"].alias("licence"),
        (-resolved_match["unlikeness"]).alias("similarity"),
        resolved_match["path"].alias("declared_in"),
        origin.alias("origin"),
    )


def terms(text: Column) -> Column:
    """Tokenize text into unigrams (words and version numbers) followed by bigrams."""
    normalized = replace(lower(text), lit("licenc"), lit("licens"))

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    return let(
        regexp_extract_all(normalized, lit(r"[0-9]+(?:\.[0-9]+)?|\p{L}+"), 0),
        append_bigrams,
    )


def _match_struct(rank: Column | int, similarity: Column, licence: Column) -> Column:
    """Build a struct that sorts the best match first."""
    return struct(
        lit(rank).alias("rank"),
        (-similarity.cast("double")).alias("unlikeness"),
        licence.alias("licence"),
        "path",
    )


def _extract_acronyms(templates: Mapping[str, Sequence[str]]) -> Column:
    """Return an array of the words that appear only in uppercase in the templates."""
    combined_text = " ".join(text for texts in templates.values() for text in texts)
    words = set(re.findall(r"[^\W\d_]+", combined_text))
    non_acronyms = {word.upper() for word in words if not word.isupper()}
    return lit(sorted(filter(str.isupper, words - non_acronyms))).cast("array<string>")


def _make_term_predicate(vocab: Iterable[str]) -> Column:
    """Build a SQL lambda that tests whether a term is in ``vocab``. Terms never need escaping."""
    in_list = "', '".join(sorted(set(vocab)))
    return expr(f"term -> term IN ('{in_list}')")


def _array_exists(array: Column, predicate: Column) -> Column:
    return call_function("exists", array, predicate)


def _sample_term_counts(files: DataFrame) -> Counter[str]:
    """Estimate term frequencies from the leading characters of the first files."""
    counts = Counter()
    for (text,) in files.select(substring("text", 1, _SAMPLE_CHARS)).take(
        _SAMPLE_FILES
    ):
        words = re.findall(r"[0-9]+(?:\.[0-9]+)?|[^\W\d_]+", (text or "").lower())
        counts.update([*words, *map(" ".join, pairwise(words))])
    return counts


def _select_anchor_terms(
    postings: DataFrame, term_counts: Counter[str], min_similarity: float
) -> dict[int, set[str]]:
    """Select anchor terms: a passage must contain at least one to reach ``min_similarity``.

    Cosine similarity is bounded by the norm of the template's unit weights on the shared terms.
    Each template can therefore skip terms, most frequent first, while their norm stays below
    ``min_similarity``. The remaining terms are its anchors, keyed by each of its window widths.
    The bound holds regardless of ``term_counts``.
    """
    anchors = defaultdict(set, {_MIN_WINDOW_WIDTH: set()})
    skipped_norms = Counter()
    rows = postings.select("term", "template", "unit_weight", "widths").collect()
    rows.sort(key=lambda row: (-term_counts[row.term], len(row.term), row.term))
    for term, template, weight, widths in rows:
        # The tolerance accounts for rounding of the similarity scores.
        if math.hypot(skipped_norms[template], weight) < min_similarity - 1e-9:
            skipped_norms[template] = math.hypot(skipped_norms[template], weight)
        else:
            for width in widths:
                anchors[width].add(term)
    return anchors


def _repartition_by_text(texts: DataFrame) -> DataFrame:
    """Repartition texts once, so the far more numerous term rows aggregate without a shuffle."""
    hashed = materialize(texts.withColumn("content", xxhash64("text")))
    num_partitions = max(
        len(hashed.inputFiles()), texts.sparkSession.sparkContext.defaultParallelism
    )
    return hashed.repartition(num_partitions, *_FILE_KEYS, "content")


def _extract_passages(
    files: DataFrame, is_licence_file: Column, is_anchor: Column, in_vocab: Column
) -> DataFrame:
    """Return the ``terms`` of each line, paragraph and full licence file containing an anchor.

    Paragraphs made up mostly of template terms are also concatenated into one extra passage.
    """

    def is_mostly_in_vocab(term_array: Column) -> Column:
        return 2 * size(call_function("filter", term_array, in_vocab)) > size(
            term_array
        )

    passages = let(
        transform(split("text", _PARAGRAPH_BREAK), terms),
        lambda paragraphs: concat(
            transform(split("text", "\n"), terms),
            paragraphs,
            F.array(
                flatten(F.filter(paragraphs, is_mostly_in_vocab)),
                when(is_licence_file, terms(col("text"))),
            ),
        ),
    )
    candidates = F.filter(
        passages, lambda term_array: _array_exists(term_array, is_anchor)
    )
    return files.select(
        *_TEXT_COLUMNS, expr("int(NULL) AS width"), explode(candidates).alias("terms")
    )


def _extract_windows(files: DataFrame, anchors: Mapping[int, set[str]]) -> DataFrame:
    """Return ``terms`` and ``width`` per sliding window with an anchor, ignoring line breaks."""
    # For n words, the terms array holds n unigrams followed by n - 1 bigrams.
    num_words = expr("int((size(terms) + 1) / 2)")

    def build_spans(width: int) -> Column:
        stride = width // _STEPS
        hits = call_function(
            "transform", col("terms"), _make_term_predicate(anchors[width])
        )
        last_steps = transform(
            hits, lambda hit, i: when(hit, (i % num_words / stride).cast("int"))
        )
        steps = transform(
            array_compact(last_steps), lambda step: sequence(step - _STEPS + 1, step)
        )
        starts = transform(
            flatten(steps),
            lambda n: greatest(least(n * stride, num_words - width), lit(0)),
        )
        return transform(
            array_distinct(starts),
            lambda start: struct(start.alias("start"), lit(width).alias("width")),
        )

    start_pos = col("start") + 1
    length = least("width", num_words)
    window_terms = concat(
        F.slice("terms", start_pos, length),
        F.slice("terms", num_words + start_pos, length - 1),
    )
    return (
        files.select(*_TEXT_COLUMNS, terms(col("text")).alias("terms"))
        .withColumn("spans", concat(*map(build_spans, sorted(anchors))))
        # With plain inline, Spark would evaluate the spans again to filter out empty arrays first.
        .select(*_TEXT_COLUMNS, "terms", inline_outer("spans"))
        .select(*_TEXT_COLUMNS, "width", window_terms.alias("terms"))
    )


def _match_templates(
    passages: DataFrame, postings: DataFrame, acronyms: Column, min_similarity: float
) -> DataFrame:
    """Return the passage-template pairs with a cosine similarity of at least ``min_similarity``.

    Out-of-vocabulary terms are only counted: each adds the minimum weight, 1, to the squared norm.
    The ratio of the in-vocabulary norm to the full norm is an upper bound on the similarity, which
    prunes most prose.

    Windows are compared only with templates of similar length. Because a window lacks context, it
    must also contain most of the template's terms, so "the MIT campus" is not a match.
    """
    # Rows with the same id and path may have different text, so key passages by content hash.
    passage_keys = [*_TEXT_COLUMNS, "passage", "width", "distinct_terms"]
    keyed = passages.withColumns(
        {"passage": xxhash64("terms"), "distinct_terms": size(array_distinct("terms"))}
    )
    vocab_terms = keyed.select(
        *passage_keys, posexplode("terms").alias("place", "term")
    ).join(broadcast(postings.select("term", "idf").distinct()), "term")
    weight = expr("(1 + ln(size(collect_set(place)))) * idf AS weight")
    vectors = (
        vocab_terms.groupBy(*passage_keys, "term", "idf")
        .agg(weight)
        .groupBy(*passage_keys)
        .agg(
            expr("sqrt(sum(weight * weight) + distinct_terms - count(*)) AS norm"),
            expr("sqrt(sum(weight * weight)) AS known_norm"),
            expr("collect_list(struct(term, weight)) AS vector"),
        )
        .filter(expr("round(known_norm / norm, 9)") >= min_similarity)
    )
    acronym = when(array_contains(acronyms, upper("term")), upper("term"))
    return (
        vectors.select(*passage_keys, "norm", inline("vector"))
        .join(broadcast(postings.withColumn("acronym", acronym)), "term")
        .withColumn("is_lookalike", expr("array_contains(capitals, acronym) IS FALSE"))
        .filter("width IS NULL OR array_contains(widths, width)")
        .groupBy(*passage_keys, "licence", "template", "template_terms")
        .agg(
            expr("round(sum(weight / norm * unit_weight), 9) AS similarity"),
            expr("count(*) AS shared_terms"),
            expr("bool_and(is_lookalike) AS is_lookalike"),
        )
        .filter("shared_terms > 1 OR NOT is_lookalike")
        .filter("width IS NULL OR 2 * shared_terms > template_terms")
        .filter(col("similarity") >= min_similarity)
    )


def _build_postings(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of the templates' L2-normalized TF-IDF vectors.

    IDF is computed over the licences, so a file's result never depends on other files. A template's
    ``widths`` are the smallest window width guaranteed to contain it, and half that width.
    """
    licence_texts = [
        (licence, text) for licence, texts in templates.items() for text in texts
    ]
    if sum(len(text) for _, text in licence_texts) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARS} characters."
        )
    names, texts = zip(*licence_texts)
    templates_df = spark.sql(
        "SELECT :names[template] AS licence, * FROM posexplode(:texts) AS t(template, text)",
        args={"names": list(names), "texts": list(texts)},
    )
    terms_df = templates_df.select(
        "template", "licence", explode(terms(col("text"))).alias("term")
    )
    doc_freq = size(collect_set("licence").over(Window.partitionBy("term")))
    weight = (1 + log("count")) * col("idf")
    by_template = Window.partitionBy("template")
    num_bigrams = (F.sum("count").over(by_template) - 1) / 2
    width = 2 ** ceil(log2(num_bigrams * _STEPS / (_STEPS - 1)))
    widths = [
        greatest(w, lit(_MIN_WINDOW_WIDTH)).cast("int") for w in (width, width / 2)
    ]
    return materialize(
        terms_df.groupBy("template", "licence", "term")
        .count()
        .withColumn("idf", 1 + log(len(templates) / doc_freq))
        .withColumn("unit_weight", weight / sqrt(F.sum(weight**2).over(by_template)))
        .withColumns(
            {"template_terms": count("*").over(by_template), "widths": F.array(widths)}
        )
        .drop("count")
    )


def _resolve_folder_licences(files: DataFrame, licence_files: DataFrame) -> DataFrame:
    """Return the match from the nearest licence file in or above each ``folder``, if any."""
    declared = licence_files.groupBy(col("folder").alias("ancestor")).agg(
        expr("min(own) own")
    )
    depths_sql = "sequence(0, if(folder = '', 0, size(split(folder, '/'))))"
    ancestors = (
        files.select("folder")
        .distinct()
        .selectExpr("folder", f"explode({depths_sql}) AS depth")
        .withColumn("ancestor", expr("substring_index(folder, '/', depth)"))
    )
    joined = lookup(ancestors, declared, "ancestor", spread_by="folder")
    candidates = joined.filter("own IS NOT NULL")
    return candidates.groupBy("folder").agg(max_by("own", "depth").alias("above"))
