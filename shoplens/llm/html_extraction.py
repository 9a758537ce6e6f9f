"""Main text extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative scores, based on how often tokens of the same zone and
kind are content in labelled pages. A linear scan then finds the span with the highest total.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.execution import register_pickle_by_value
from shoplens.llm.arrays import use_small_batches
from shoplens.llm.corpus import draw, text_or_empty
from shoplens.llm.html_tokens import (
    ARTICLE,
    BOX_TAG,
    FURNITURE,
    INLINE_TAG,
    INSET,
    ITEM_TAG,
    LINK_TAG,
    LINK_TEXT,
    LIST_TAG,
    LONG_RUN,
    MAIN,
    PLAIN,
    PROSE,
    PROSE_TAG,
    SHORT_RUN,
    Token,
    tokens,
)

register_pickle_by_value(__name__)

_LABEL_COLUMNS = ["html", "content_start", "content_end"]

Weights = Mapping[tuple[str, str], float]

# Two zones and a kind that need page-level context: the declared article, everything outside the
# declared content, and prose whose container style differs from that of the largest text container.
_DECLARED = "declared"
_OUTSIDE = "outside"
_STRAY_PROSE = "stray prose"
# A declared zone with a smaller fraction of the words is treated as a teaser and ignored.
_MIN_DECLARED_RATIO = 0.15
# If a page has this much prose and all of it is marked as boilerplate, assume that a class like
# "sidebar-right" was applied to the whole page.
_SUBSTANTIAL_PROSE_WORDS = 100

# Prior probability that a token is content. Looked up by (zone, kind) first, then by zone, then
# by kind.
_PRIORS = {(_DECLARED, LINK_TEXT): 0.2, (_DECLARED, LINK_TAG): 0.9}
_ZONE_PRIORS = {_DECLARED: 0.995, _OUTSIDE: 0.02, FURNITURE: 0.005, INSET: 0.995}
_WORD_PRIORS = {
    PROSE: 0.9,
    LONG_RUN: 0.8,
    _STRAY_PROSE: 0.25,
    SHORT_RUN: 0.3,
    LINK_TEXT: 0.05,
}
_TAG_PRIORS = {
    INLINE_TAG: 0.98,
    PROSE_TAG: 0.96,
    ITEM_TAG: 0.96,
    LIST_TAG: 0.8,
    LINK_TAG: 0.1,
    BOX_TAG: 0.1,
}
_PRIOR_TOKENS = 50


def label_by_markup(pages: DataFrame, sample_pages: int = 5000) -> DataFrame:
    """Label pages that declare their article with an element or a class such as "post".

    Samples about ``sample_pages`` distinct pages by hash. Returns their ``html`` with
    ``content_start`` and ``content_end``, the range of start offsets of the content tokens.
    """

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch["html"].to_pylist():
                if content := _declared_content_range(_tokenize_with_zones(page)):
                    yield pa.record_batch(
                        [[page], [content.start], [content.stop]], _LABEL_COLUMNS
                    )

    is_sampled = draw("page sample", "html") < sample_pages / max(1, pages.count())
    sample = pages.select(text_or_empty("html")).filter(is_sampled).distinct()
    return sample.mapInArrow(
        label_pages, "html string, content_start bigint, content_end bigint"
    )


def fit_weights(labelled: DataFrame, tag_cost: float = 8.0) -> Weights:
    """Fit a weight for each (zone, kind) pair from pages in the ``label_by_markup`` format.

    A word's weight is ``P(content)`` and a tag's is ``-tag_cost * (1 - P(content))``. To cover
    pages with no declared content, every token also counts towards the ``PLAIN`` zone. These labels
    come from different sites, so their weight in that zone is capped at that of the prior. Rows
    containing a null are ignored. With no labels, the weights come from the priors alone.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = Counter()
        for batch in batches:
            for page, start, end in zip(*batch.to_pydict().values()):
                for token in _tokenize_with_zones(page):
                    token_counts[
                        token.zone, token.kind, start <= token.position < end
                    ] += 1
        if token_counts:
            columns = [*map(list, zip(*token_counts)), list(token_counts.values())]
            yield pa.record_batch(columns, ["zone", "kind", "is_content", "n"])

    counts_df = (
        labelled.select(*_LABEL_COLUMNS)
        .dropna()
        .mapInArrow(
            count_tokens, "zone string, kind string, is_content boolean, n bigint"
        )
        .rollup("kind", "zone")
        .agg(F.expr("sum(if(is_content, n, 0)) AS n_content"), F.sum("n").alias("n"))
    )
    counts = {
        (row.zone, row.kind): (row.n_content, row.n) for row in counts_df.collect()
    }

    def estimate_content_probability(zone: str, kind: str) -> float:
        kind_prior = (_WORD_PRIORS | _TAG_PRIORS)[kind]
        prior = _PRIORS.get((zone, kind)) or _ZONE_PRIORS.get(zone, kind_prior)
        n_content, n = counts.get((None if zone == PLAIN else zone, kind), (0, 0))
        prior_strength = _PRIOR_TOKENS + (n if zone == PLAIN else 0)
        return (n_content + prior_strength * prior) / (n + prior_strength)

    def compute_weight(zone: str, kind: str) -> float:
        probability = estimate_content_probability(zone, kind)
        return probability if kind in _WORD_PRIORS else tag_cost * (probability - 1)

    zones = [*_ZONE_PRIORS, PLAIN]
    kinds = [*_WORD_PRIORS, *_TAG_PRIORS]
    return {
        (zone, kind): compute_weight(zone, kind) for zone in zones for kind in kinds
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the ``text`` of its top-scoring ``html`` span.

    Boilerplate inside the span, such as an advert between two paragraphs, is removed. Character
    references are decoded, and whitespace runs and block boundaries collapse to a single space.
    Null pages and pages without content yield empty text. Ties go to the first span. Rows are
    processed independently, so duplicates are preserved. Long pages are not truncated, other
    columns are ignored, and empty input yields an empty result.
    """
    use_small_batches(pages.sparkSession)
    weights = dict(weights)

    @F.arrow_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(page.as_py(), weights) for page in html], pa.string()
        )

    return pages.select(
        "page_id", "url", extract_text(text_or_empty("html")).alias("text")
    )


def max_sum_subarray(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm), which is empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, position + 1)
            best_sum = running_sum
    return best_span


def _declared_content_range(page_tokens: list[Token]) -> range:
    """Return the declared article's offset range, excluding leading and trailing link lists."""
    declared = [token for token in page_tokens if token.zone == _DECLARED]
    word_offsets = [
        token.position
        for token in declared
        if token.n_words and token.kind != LINK_TEXT
    ]
    if not word_offsets:
        return range(0)
    link_offsets = [
        token.position for token in declared if token.kind in (LINK_TEXT, LINK_TAG)
    ]
    start = max(
        [
            declared[0].position,
            *(pos + 1 for pos in link_offsets if pos < word_offsets[0]),
        ]
    )
    return range(
        start,
        min(
            [
                declared[-1].position + 1,
                *(pos for pos in link_offsets if pos > word_offsets[-1]),
            ]
        ),
    )


def _tokenize_with_zones(page: str) -> list[Token]:
    """Tokenize a page and resolve the zones and kinds that depend on page context."""
    page_tokens = list(tokens(page))
    prose = [token for token in page_tokens if token.kind == PROSE and token.n_words]
    is_all_boilerplate = all(token.zone in (FURNITURE, INSET) for token in prose)
    if (
        is_all_boilerplate
        and sum(token.n_words for token in prose) >= _SUBSTANTIAL_PROSE_WORDS
    ):
        page_tokens = list(tokens(page, trust_names=False))

    words_by_zone = Counter()
    words_by_container = Counter()
    for token in page_tokens:
        if (
            token.n_words
            and token.kind != LINK_TEXT
            and token.zone not in (FURNITURE, INSET)
        ):
            words_by_zone[token.zone] += token.n_words
            words_by_container[token.box] += token.n_words
    zone_roles = _resolve_zone_roles(words_by_zone)
    main_style = (
        max(words_by_container, key=words_by_container.get).style
        if words_by_container
        else None
    )

    def resolve_kind(index: int, token: Token) -> str:
        if token.kind in (PROSE, LONG_RUN) and token.box.style != main_style:
            return _STRAY_PROSE
        neighbours = (
            page_tokens[max(index - 1, 0) : index + 2] if token.kind == ITEM_TAG else ()
        )
        return (
            LINK_TAG
            if any(other.kind == LINK_TAG for other in neighbours)
            else token.kind
        )

    return [
        token._replace(
            zone=zone_roles.get(token.zone, token.zone), kind=resolve_kind(index, token)
        )
        for index, token in enumerate(page_tokens)
    ]


def _resolve_zone_roles(words_by_zone: Mapping[str, int]) -> dict[str, str]:
    """Map markup zones to scoring zones, using the narrowest declared zone with enough words."""
    min_words = max(1, _MIN_DECLARED_RATIO * sum(words_by_zone.values()))
    if words_by_zone[ARTICLE] >= min_words:
        return {ARTICLE: _DECLARED, MAIN: _OUTSIDE, PLAIN: _OUTSIDE}
    if words_by_zone[ARTICLE] + words_by_zone[MAIN] >= min_words:
        return {ARTICLE: PLAIN, MAIN: PLAIN, PLAIN: _OUTSIDE}
    return {ARTICLE: PLAIN, MAIN: PLAIN}


def _extract_page_text(page: str, weights: Weights) -> str:
    page_tokens = _tokenize_with_zones(page)
    scores = (
        weights[t.zone, t.kind] * (1 if t.kind in _TAG_PRIORS else t.n_words)
        for t in page_tokens
    )
    best_span = page_tokens[max_sum_subarray(scores)]
    fragments = (
        " " if t.n_words and t.zone in (FURNITURE, INSET) else t.text for t in best_span
    )
    return " ".join("".join(fragments).split())
