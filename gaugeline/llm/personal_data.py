"""Redact personal identifiers (PII) and the terms that could disclose a redacted identifier.

Follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (2016). An entity c has information content IC(c) = -log p(c), and a term t reveals
PMI(c; t) = log p(c | t) - log p(c) of it. The probabilities are estimated from the corpus itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    first,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from gaugeline.functions.evaluation import let, evaluate_once
from gaugeline.functions.payloads import build_struct
from gaugeline.llm.columns import (
    passthrough_col,
    select_with_passthrough,
    passthrough_hash,
    restore_passthrough,
    text_digest,
    text_or_empty,
)
from gaugeline.llm.execution import materialise
from gaugeline.llm.key_filter import prefilter_by_keys, with_candidate_flag
from gaugeline.llm.spans import (
    Detector,
    _match_to_span,
    detect,
    matches,
    replace_spans,
    prefix_scan,
)
from gaugeline.skew.lookup import lookup
from gaugeline.workspace import stage

TERM_KIND = "term"

_TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_STEM_SUFFIX = "*"
_TERMS_TYPE = "array<struct<start: int, end: int, value: string>>"

# A text with more entity groups than this is a listing, such as a staff directory or a log.
_LISTING_GROUP_THRESHOLD = 8


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(_extract_digits(match)), ""), luhn_value)
    checksum = aggregate(values, lit(0), lambda acc, value: acc + value)
    return length(_extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
PII_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues=("@",),
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, clues=("+",)),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds that decide when a term discloses an entity.

    A term co-occurs with an entity in every document that contains both, at any distance. It
    discloses the entity if PMI is at least ``threshold`` times IC, where 1 means that the term
    never occurs without it, and if they co-occur in at least ``least_texts`` distinct texts. Without
    this minimum support, every rare word in a single text would appear to disclose. Near duplicates
    count as distinct texts, so remove them first. A term is generalised to its stem: the first
    ``stem_length`` characters followed by an asterisk.
    """

    threshold: float = 0.9
    least_texts: int = 2
    stem_length: int = 3


def sanitise(
    docs: DataFrame,
    detectors: Sequence[Detector] = PII_DETECTORS,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Redact personal data from ``text`` and record the changes in ``spans``.

    Each detected value is a protected entity and is replaced by its kind in brackets. In documents
    that mention an entity, every term that discloses it is replaced by its stem, or removed if the
    stem also discloses an entity in that document. Documents without an identifier are unchanged.
    A span has a ``kind``, its ``start`` and ``end`` in the original text, and its ``replacement``.

    All rows count towards the probabilities, including duplicates, but identical texts count once
    towards ``least_texts`` and get the same result. ``doc_id`` is not used. A null text stays null,
    with no spans. The threshold is inclusive, and an entity present in every row has no disclosing
    terms. Long texts are scanned in full, and a long listing avoids a cross join of its terms and
    entities.
    """
    pii_spans = col("found")
    detected_spans = detect(text_or_empty(), detectors)
    scanned = select_with_passthrough(
        docs, digest=text_digest(), found=evaluate_once(detected_spans)
    )
    affected = materialise(
        docs.sparkSession, lambda: scanned.filter(size(pii_spans) > 0)
    )
    texts = affected.select("digest", "found", passthrough_col("text").alias("text"))
    exposed_terms = materialise(
        docs.sparkSession, lambda: _find_exposed_terms(docs, texts, policy)
    )

    with_terms = lookup(
        affected.withColumn("origin", passthrough_hash(affected)),
        exposed_terms,
        ["digest"],
        ["origin"],
    )
    spans = _merge_spans(pii_spans, col("terms"), term_rank=len(detectors))
    with_spans = with_terms.withColumn("spans", evaluate_once(spans))
    redacted_text = replace_spans(
        passthrough_col("text"), col("spans"), lambda span: span["replacement"]
    )
    redacted = restore_passthrough(with_spans, text=redacted_text, spans=col("spans"))
    return redacted.union(
        restore_passthrough(
            _filter_unaffected_rows(docs, texts, detected_spans), spans=array()
        )
    )


def _filter_unaffected_rows(
    docs: DataFrame, affected: DataFrame, detected_spans: Column
) -> DataFrame:
    """Return rows without an identifier, rescanning only texts whose hash may be in ``affected``."""
    text_hash = xxhash64("text").alias("version")
    hashed = select_with_passthrough(docs, text=col("text"), version=text_hash)
    flagged = with_candidate_flag(
        hashed, affected.select(text_hash), ["version"], "is_suspect"
    )
    is_clean = when(col("is_suspect"), size(detected_spans) == 0).otherwise(True)
    return flagged.withColumn("is_clean", evaluate_once(is_clean)).filter("is_clean")


def _find_exposed_terms(
    docs: DataFrame, texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the disclosing ``terms`` per ``digest``, each with its replacement as ``value``."""
    texts = stage(
        texts.groupBy("digest").agg(
            first("text").alias("text"),
            first("found").alias("found"),
            count("*").alias("copies"),
        )
    )
    n_docs = max(docs.count(), 1)
    empty_result = texts.limit(0).select(
        "digest", lit(None).cast(_TERMS_TYPE).alias("terms")
    )
    mentions = stage(_group_entity_mentions(texts, n_docs, policy))
    if mentions.isEmpty():
        return empty_result
    rare_terms = stage(_find_rare_terms(docs, texts, mentions, policy))
    candidate_pairs = stage(
        _build_candidate_pairs(rare_terms, stage(_with_cohorts(mentions)))
    )

    # A term may disclose many entities, so deduplicate per text before locating its occurrences.
    exposed_terms = stage(
        _with_replacements(
            stage(_find_disclosing_terms(candidate_pairs, n_docs, policy)), policy
        )
    )
    return (
        empty_result
        if exposed_terms.isEmpty()
        else _locate_exposed_terms(exposed_terms, texts)
    )


def _locate_exposed_terms(exposed_terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect the offsets and replacements of the exposed terms in each text."""
    exposed_texts = prefilter_by_keys(texts, exposed_terms, ["digest"]).join(
        exposed_terms, "digest", "semi"
    )
    occurrences = exposed_texts.select(
        "digest", inline(matches(col("text"), _TERM_PATTERN))
    ).select("digest", "start", "end", lower("value").alias("term"))
    return (
        prefilter_by_keys(occurrences, exposed_terms, ["digest", "term"])
        .join(exposed_terms, ["digest", "term"])
        .groupBy("digest")
        .agg(collect_list(struct("start", "end", "value")).alias("terms"))
    )


def _group_entity_mentions(
    texts: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``digest``'s entity groups (``entities``) and their row counts (``with_entity``).

    Entities that occur in the same texts are disclosed by the same terms, so they form one group.
    A term co-occurs with a group in at most ``with_entity`` rows, which gives an upper ``bound`` on
    the document frequency of any term that can reach the threshold.
    """
    entity_keys = transform(
        "found", lambda span: concat_ws(":", span["kind"], lower(span["value"]))
    )
    entity_key = explode(array_distinct(entity_keys)).alias("name")
    text_entities = stage(texts.select("digest", "copies", entity_key))
    entity_groups = text_entities.groupBy("name").agg(
        _text_set_fingerprint().alias("entities"),
        F.sum("copies").alias("with_entity"),
        count("*").alias("texts"),
    )
    entity_freq = col("with_entity")
    entity_groups = stage(
        entity_groups.filter(
            (col("texts") >= policy.least_texts) & (entity_freq < n_docs)
        )
    )
    # Add one row of slack so that rounding never drops a term that is exactly on the threshold.
    bound = (entity_freq * F.pow(n_docs / entity_freq, 1 - policy.threshold) + 1).alias(
        "bound"
    )
    mentions = lookup(text_entities, entity_groups, ["name"], ["digest"], "inner")
    return mentions.select(
        "digest", "copies", "entities", entity_freq, bound
    ).distinct()


def _text_set_fingerprint() -> Column:
    """Return an aggregate that fingerprints a set of texts by summing each half of their digests."""
    halves = (conv(F.hex(substring("digest", start, 8)), 16, 10) for start in (1, 9))
    sums = (F.sum(half.cast("decimal(28, 0)")) for half in halves)
    return unhex(md5(concat_ws(":", *sums)))


def _with_cohorts(mentions: DataFrame) -> DataFrame:
    """Add a ``cohort`` column and collapse each listing's mentions to one row per cohort.

    The collapsed rows have null ``entities``. A cohort holds the entities that appear in the same
    listings. Those listings add equally to a term's co-occurrence count with each member, and if
    they alone make the term disclose any member, it discloses the rarest one.
    """
    is_listing = (count("*") > _LISTING_GROUP_THRESHOLD).alias("is_listing")
    listings = stage(mentions.groupBy("digest").agg(is_listing).filter("is_listing"))
    flagged = lookup(mentions, listings, ["digest"], ["entities"])
    listings_by_entity = flagged.filter("is_listing").groupBy("entities")
    cohorts = stage(listings_by_entity.agg(_text_set_fingerprint().alias("cohort")))
    return (
        lookup(flagged, cohorts, ["entities"], ["digest"])
        .withColumn("entities", when(isnull("is_listing"), col("entities")))
        .groupBy("digest", "copies", "entities", "cohort")
        .agg(F.min("with_entity").alias("with_entity"), F.max("bound").alias("bound"))
    )


def _find_rare_terms(
    docs: DataFrame, texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``term`` of a text that is rare enough to disclose one of that text's entities.

    ``with_term`` is the term's document frequency. Stems count as terms here.
    """
    bounds = stage(mentions.groupBy("digest").agg(F.max("bound").alias("bound")))
    max_bound = bounds.agg(F.max("bound")).first()[0] or 0
    term = explode(_extract_terms_and_stems(text_or_empty(), policy)).alias("term")
    text_terms = stage(texts.join(bounds, "digest").select("digest", "bound", term))
    corpus_terms = prefilter_by_keys(docs.select(term), text_terms, ["term"])
    vocabulary = corpus_terms.groupBy("term").agg(count("*").alias("with_term"))
    frequencies = stage(
        vocabulary.filter(col("with_term").between(policy.least_texts, max_bound))
    )
    candidates = prefilter_by_keys(text_terms, frequencies, ["term"])
    with_frequencies = lookup(candidates, frequencies, ["term"], ["digest"], "inner")
    return with_frequencies.filter("with_term <= bound").drop("bound")


def _build_candidate_pairs(rare_terms: DataFrame, mentions: DataFrame) -> DataFrame:
    """Pair each rare term of a text with each entity group or cohort that it may disclose."""
    return lookup(rare_terms, mentions, ["digest"], ["term"], "inner").filter(
        "with_term <= bound"
    )


def _find_disclosing_terms(
    candidate_pairs: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return the (``digest``, ``term``) pairs where the term discloses an entity of that text."""
    pair_counts = stage(
        candidate_pairs.groupBy(
            "entities", "cohort", "term", "with_entity", "with_term"
        ).agg(build_struct(rows=F.sum("copies"), texts=count("*")).alias("shared"))
    )
    listing_counts = pair_counts.filter("entities IS NULL").selectExpr(
        "cohort", "term", "shared AS listed"
    )
    non_listing_counts = when(isnotnull("entities"), col("shared"))
    joint_freq, n_texts = (
        coalesce(non_listing_counts[field], lit(0))
        + coalesce(col("listed")[field], lit(0))
        for field in ("rows", "texts")
    )
    information_content = -log(col("with_entity") / n_docs)
    pmi = log(joint_freq / col("with_term")) + information_content
    disclosures = stage(
        lookup(pair_counts, listing_counts, ["cohort", "term"], ["entities"])
        .filter(
            (n_texts >= policy.least_texts)
            & (pmi >= policy.threshold * information_content)
        )
        .select(
            explode(array_compact(array("entities", "cohort"))).alias("subject"), "term"
        )
        .distinct()
    )
    keyed_pairs = candidate_pairs.select(
        "digest", coalesce("entities", "cohort").alias("subject"), "term"
    )
    disclosing_pairs = lookup(
        keyed_pairs, disclosures, ["subject", "term"], ["digest"], "semi"
    )
    return disclosing_pairs.select("digest", "term").distinct()


def _extract_terms_and_stems(text: Column, policy: DisclosurePolicy) -> Column:
    def add_stems(terms: Column) -> Column:
        prefixes = transform(terms, lambda term: substring(term, 1, policy.stem_length))
        stems = transform(
            array_distinct(prefixes), lambda prefix: _stem(prefix, policy)
        )
        return array_union(terms, stems)

    return let(_extract_terms(text), add_stems)


def _extract_terms(text: Column) -> Column:
    """Return the lowercased terms, once for each distinct casing in the text."""
    raw_terms = array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0))
    return transform(raw_terms, lambda term: lower(term))


def _stem(term: Column, policy: DisclosurePolicy) -> Column:
    return concat(substring(term, 1, policy.stem_length), lit(_STEM_SUFFIX))


def _with_replacements(
    disclosing_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Set each term's replacement ``value`` to its stem, or to "" if the stem also discloses."""
    is_stem = col("term").endswith(_STEM_SUFFIX)
    disclosing_stems = (
        disclosing_terms.filter(is_stem)
        .toDF("digest", "stem")
        .withColumn("removal", lit(""))
    )
    return (
        disclosing_terms.filter(~is_stem)
        .withColumn("stem", _stem(col("term"), policy))
        .join(disclosing_stems, ["digest", "stem"], "left")
        .select("digest", "term", coalesce("removal", "stem").alias("value"))
    )


def _merge_spans(pii_spans: Column, terms: Column, term_rank: int) -> Column:
    """Merge identifier and term spans in order, dropping terms covered by an identifier."""

    def to_output_span(span: Column) -> Column:
        kind = span["kind"]
        label = concat(lit("["), upper(kind), lit("]"))
        replacement = when(kind == TERM_KIND, span["value"]).otherwise(label)
        return build_struct(
            start=span["start"], end=span["end"], kind=kind, replacement=replacement
        )

    def resolve_overlaps(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            prev_max_end = coalesce(get(max_ends, index - 1), lit(0))
            return (span["kind"] != TERM_KIND) | (span["end"] > prev_max_end)

        def clip_term(span: Column, index: Column) -> Column:
            # A term that overlaps the next identifier must not overwrite its label or leak its value.
            next_start = get(spans, index + 1)["start"]
            overlaps_next = (span["kind"] == TERM_KIND) & (next_start < span["end"])
            truncated = span.withField("end", next_start).withField("value", lit(""))
            return when(overlaps_next, truncated).otherwise(span)

        return transform(
            F.filter(transform(spans, clip_term), should_keep), to_output_span
        )

    term_spans = transform(
        terms, lambda term: _match_to_span(term, term_rank, TERM_KIND)
    )
    return let(
        sort_array(concat(pii_spans, coalesce(term_spans, array()))),
        lambda spans: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: resolve_overlaps(spans, max_ends),
        ),
    )
