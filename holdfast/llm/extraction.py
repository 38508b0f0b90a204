"""Extract the main text of web pages by removing each site's template.

Every subtree of a page is hashed, Spark counts the pages per host that contain each hash, and recurring subtrees
are removed. Only hashes are shuffled for this aggregation, and duplicate pages count once.

Frequency counts cannot detect boilerplate that varies between pages, such as reader comments, or any boilerplate on
hosts with few pages. The remaining content is therefore also filtered with markup-based heuristics.
"""

import re
from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.chunks import map_chunks
from holdfast.llm.frames import restore_columns, set_aside, text_or_empty
from holdfast.llm.markup import PROSE_TAGS, TEXT_NODE_TAG, Node, read_page
from holdfast.operators.joins import lookup
from holdfast.session import materialize, materialize_and_clean_up

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe".split()
)
# Prefixes of classes that describe the page rather than the element, as in `has-sidebar` or `tag-cookies`.
MODIFIER_PREFIXES = frozenset("category has no tag with without".split())

KEPT = "kept"
TEMPLATE = "template"
FURNITURE = "furniture"
# The content root is the deepest container with more than this share of the text, with recurring text down-weighted.
_MAIN_CONTENT_SHARE = 0.6
_RECURRING_WEIGHT = 0.1
# A semantic region with no headline and less than this share of the text is treated as a teaser.
_TEASER_SHARE = 0.2
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PAGE_PROFILE_TYPE = pa.struct(
    {"variant": pa.int64(), "subtrees": pa.list_(pa.int64())}
)
_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "template_chars": pa.int64(), "furniture_chars": pa.int64()}
)

ElementSignature = tuple[int, str, str | None]


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum number and share of a host's pages that must contain a subtree for it to be part of the template.

    Articles also repeat phrases, so body text is removed only if it meets the two stricter `ubiquitous_*` thresholds.
    Regardless of host size, a template has at most 1 / `min_share` times as many subtrees as the host's average page.
    """

    min_pages: int = 3
    min_share: float = 0.005
    ubiquitous_pages: int = 5
    ubiquitous_share: float = 0.6

    def __post_init__(self):
        if not (
            2 <= self.min_pages <= self.ubiquitous_pages
            and 0 < self.min_share <= self.ubiquitous_share <= 1
        ):
            raise ValueError(
                f"a template needs two pages and a positive share, and ubiquity no less: {self}"
            )


def detect_site_templates(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    html: str = "html",
    url: str = "url",
) -> DataFrame:
    """Return one row per `host` and recurring `subtree`, with its `pages` count, page `share` and `ubiquitous` flag.

    Pages on the same host that differ only in markup-detected boilerplate count once. Pages without a host or
    without text are ignored. The result can be stored and applied to later crawls of the same sites.
    """
    return detect_templates_from_profiles(profile_pages(pages, html, url), thresholds)


def profile_pages(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Return the `host`, deduplication key (`variant`) and `subtrees` hashes of each page that has a host and text.

    Profiles contain everything template detection needs. Append them to a table after each crawl so that
    `detect_templates_from_profiles` can use all crawls without rereading old HTML, including for hosts that have
    too few pages in any single crawl.
    """
    profile = map_chunks(
        _profile_batch, "variant bigint, subtrees array<bigint>", text_or_empty(html)
    )
    profiles = pages.where(_extract_host(url) != "").select(
        _extract_host(url).alias("host"), profile.alias("page")
    )
    return profiles.where("size(page.subtrees) > 0").select("host", "page.*")


def detect_templates_from_profiles(
    profiles: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Compute the `detect_site_templates` result from `profile_pages` output. Unchanged recrawled pages count once."""
    variants = materialize(
        profiles.groupBy("host", "variant")
        .agg(F.min("subtrees").alias("subtrees"))
        .drop("variant")
    )
    host_sizes = variants.groupBy("host").agg(F.count("*").alias("host_pages"))
    counts = variants.select("host", F.explode("subtrees").alias("subtree")).groupBy(
        "host", "subtree"
    )
    counts = counts.agg(F.count("*").alias("pages")).where(
        F.col("pages") >= thresholds.min_pages
    )
    share = F.col("pages") / F.col("host_pages")
    ubiquitous = (F.col("pages") >= thresholds.ubiquitous_pages) & (
        share >= thresholds.ubiquitous_share
    )
    recurring = lookup(counts, host_sizes, "host", "inner").where(
        share >= thresholds.min_share
    )
    return recurring.select(
        "host", "subtree", "pages", share.alias("share"), ubiquitous.alias("ubiquitous")
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    html: str = "html",
    url: str = "url",
) -> DataFrame:
    """Add each page's main `text` and removed character counts: `template_chars` and `furniture_chars` (boilerplate).

    `templates` is the output of `detect_site_templates` and is computed from `pages` by default. Character references
    are decoded, whitespace within a block is collapsed, and the trimmed blocks are joined by newlines in page order.

    Null or empty HTML yields empty text, and long pages are never truncated. A page whose URL is null or has no host
    has no template. Duplicate rows get the same text and do not inflate template counts. If two sibling containers
    have equal weight, neither is the content root. Empty input yields empty output, and input columns are preserved
    unless an output column has the same name.
    """

    def collect_templates_by_host() -> DataFrame:
        templates_df = (
            detect_site_templates(pages, html=html, url=url)
            if templates is None
            else templates
        )
        exprs = {
            "recurring": F.col("subtree"),
            "ubiquitous": F.when(F.col("ubiquitous"), F.col("subtree")),
        }
        return templates_df.groupBy("host").agg(
            *[F.sort_array(F.collect_list(exprs[name])).alias(name) for name in exprs]
        )

    # Materialize so Spark knows the table's size: it broadcasts a small table and otherwise splits skewed hosts.
    host_templates = materialize_and_clean_up(collect_templates_by_host)
    joined = lookup(
        set_aside(pages, host=_extract_host(url), content=text_or_empty(html)),
        host_templates,
        "host",
    )
    schema = "text string, template_chars bigint, furniture_chars bigint"
    extracted = joined.withColumn(
        "result",
        map_chunks(_extract_batch, schema, "content", "recurring", "ubiquitous"),
    )
    return restore_columns(
        extracted.select("*", "result.*"), pages, *_EXTRACTION_TYPE.names
    )


def _extract_host(url: str) -> Column:
    return F.lower(F.regexp_extract(text_or_empty(url), "://(?:[^/?#]*@)?([^/?#]*)", 1))


def _profile_batch(pages: pa.Array) -> pa.Array:
    def profile_page(html: str) -> tuple[int, list[int]]:
        nodes = read_page(html)
        content_digests = [
            node.digest
            for node, label in zip(nodes, _classify_nodes(nodes, (), ()))
            if node.text and label == KEPT
        ]
        return hash(tuple(content_digests)), sorted(
            {node.digest for node in nodes if node.chars}
        )

    return pa.array(map(profile_page, pages.to_pylist()), _PAGE_PROFILE_TYPE)


def _extract_batch(
    pages: pa.Array, recurring: pa.Array, ubiquitous: pa.Array
) -> pa.Array:
    def extract_page(html: str, *templates: pa.ListScalar) -> tuple[str, int, int]:
        nodes = read_page(html)
        blocks = {KEPT: [], TEMPLATE: [], FURNITURE: []}
        digests = np.array([node.digest for node in nodes], np.int64)
        for node, label in zip(
            nodes,
            _classify_nodes(
                nodes,
                *[_match_template_digests(template, digests) for template in templates],
            ),
        ):
            if node.text:
                blocks[label].append(node.text)
        return (
            "\n".join(blocks[KEPT]),
            sum(map(len, blocks[TEMPLATE])),
            sum(map(len, blocks[FURNITURE])),
        )

    return pa.array(
        map(extract_page, pages.to_pylist(), recurring, ubiquitous), _EXTRACTION_TYPE
    )


def _match_template_digests(template: pa.ListScalar, digests: np.ndarray) -> set[int]:
    """Return the page digests found in the host's sorted template list. Binary search keeps long lists cheap."""
    if not template.is_valid or not len(template):
        return set()
    template_digests = template.values.to_numpy()
    return set(
        digests[
            template_digests.take(template_digests.searchsorted(digests), mode="clip")
            == digests
        ].tolist()
    )


def _classify_nodes(
    nodes: Sequence[Node], recurring: Container[int], ubiquitous: Container[int]
) -> list[str]:
    """Label each node as kept, template or boilerplate (`FURNITURE`). Removal applies to the node's whole subtree."""
    boilerplate_mask = _flag_boilerplate(nodes)
    weights = _compute_content_weights(nodes, boilerplate_mask, recurring, ubiquitous)
    region = _find_semantic_region(nodes, boilerplate_mask, weights)
    content_root = region or _find_content_container(nodes, weights)
    blocks = [
        node
        for node in nodes[content_root.place : content_root.end]
        if node.text and not boilerplate_mask[node.place]
    ]
    # A site may consist mostly of versions of one article, which is ubiquitous from its first line but not a template.
    is_ubiquitous = [node.digest in ubiquitous for node in blocks]
    is_article_version = (
        region is not None
        and any(is_ubiquitous[:1])
        and 2 * sum(is_ubiquitous) > len(blocks)
    )
    body_signatures = (
        _find_body_text_signatures(nodes, weights, recurring) if recurring else ()
    )
    headline = (
        None
        if region is None
        else _find_preceding_headline(region, nodes, boilerplate_mask)
    )

    def is_template(node: Node) -> bool:
        if node.digest not in recurring or node.holds(content_root):
            return False
        if not content_root.holds(node) or boilerplate_mask[node.place]:
            return True
        if node.digest in ubiquitous:
            return not is_article_version
        return _is_link_heavy(node) or not (
            node.tag in PROSE_TAGS
            or node.tag == TEXT_NODE_TAG
            or _element_signature(node) in body_signatures
        )

    def is_boilerplate(node: Node) -> bool:
        if boilerplate_mask[node.place] or not node.text or content_root.holds(node):
            return boilerplate_mask[node.place]
        return (
            _is_link_heavy(node)
            if region is None
            else not (headline and headline.holds(node))
        )

    labels = [KEPT]
    for node in nodes[1:]:
        in_template = labels[node.parent] == TEMPLATE or is_template(node)
        labels.append(
            TEMPLATE if in_template else FURNITURE if is_boilerplate(node) else KEPT
        )
    return labels


def _flag_boilerplate(nodes: Sequence[Node]) -> list[bool]:
    """Flag the nodes within elements that the markup identifies as boilerplate.

    Forms, headers and class or id keywords are weak signals and are ignored on elements that wrap the main content.
    """
    main_counts, headline_counts = (
        [0, *accumulate(map(predicate, nodes))]
        for predicate in (_is_main, lambda node: node.tag == "h1")
    )
    boilerplate_mask, in_content = [False], [False]
    for node in nodes[1:]:
        has_weak_signal = (
            node.tag == "form"
            or (node.tag == "header" and not in_content[node.parent])
            or _has_boilerplate_name(node)
        )
        has_headline = headline_counts[node.end] > headline_counts[node.place]
        wraps_content = main_counts[node.end] > main_counts[node.place] or (
            has_headline and 2 * node.chars > nodes[0].chars
        )
        has_strong_signal = (
            node.tag in BOILERPLATE_TAGS
            or node.attributes.get("role") in BOILERPLATE_ROLES
        )
        boilerplate_mask.append(
            boilerplate_mask[node.parent]
            or has_strong_signal
            or (has_weak_signal and not wraps_content)
        )
        in_content.append(
            in_content[node.parent] or node.tag == "article" or _is_main(node)
        )
    return boilerplate_mask


def _compute_content_weights(
    nodes: Sequence[Node],
    boilerplate_mask: Sequence[bool],
    recurring: Container[int],
    ubiquitous: Container[int],
) -> list[float]:
    """Weight each subtree by its amount of page-specific, non-link text."""

    def node_weight(node: Node) -> float:
        if not node.text or boilerplate_mask[node.place] or node.digest in ubiquitous:
            return 0
        return (node.chars - node.link_chars) * (
            _RECURRING_WEIGHT if node.digest in recurring else 1
        )

    prefix_sums = [0, *accumulate(map(node_weight, nodes))]
    return [prefix_sums[node.end] - prefix_sums[node.place] for node in nodes]


def _find_semantic_region(
    nodes: Sequence[Node], boilerplate_mask: Sequence[bool], weights: Sequence[float]
) -> Node | None:
    """Return the page's article, the common ancestor of its articles, or else its main element, ignoring teasers."""
    for is_candidate in (lambda node: node.tag == "article", _is_main):
        outermost = []
        for node in nodes:
            if (
                is_candidate(node)
                and not boilerplate_mask[node.place]
                and not (outermost and outermost[-1].holds(node))
            ):
                outermost.append(node)
        with_headline = [
            node
            for node in outermost
            if any(
                descendant.tag == "h1" for descendant in nodes[node.place : node.end]
            )
        ]
        if matches := with_headline or [
            node
            for node in outermost
            if weights[node.place] >= _TEASER_SHARE * weights[0]
        ]:
            region = matches[0]
            while not region.holds(matches[-1]):
                region = nodes[region.parent]
            return region
    return None


def _find_content_container(nodes: Sequence[Node], weights: Sequence[float]) -> Node:
    candidates = [
        node for node in nodes if weights[node.place] > _MAIN_CONTENT_SHARE * weights[0]
    ]
    containers = [
        node
        for node in candidates
        if len(node.parts) > 1 and (node.tag not in PROSE_TAGS or node.tag == "td")
    ]
    return containers[-1] if containers else nodes[0]


def _find_body_text_signatures(
    nodes: Sequence[Node], weights: Sequence[float], recurring: Container[int]
) -> set[ElementSignature]:
    """Return the signatures of body text: those with non-recurring content or most of their parent's weight."""
    totals = Counter()
    for node in nodes:
        totals[_element_signature(node)] += weights[node.place]
    non_recurring = {
        _element_signature(node)
        for node in nodes
        if node.chars and node.digest not in recurring
    }
    return non_recurring | {
        signature
        for signature, total in totals.items()
        if 2 * total > weights[signature[0]]
    }


def _find_preceding_headline(
    region: Node, nodes: Sequence[Node], boilerplate_mask: Sequence[bool]
) -> Node | None:
    """Return the last headline before the end of the region. Some layouts place the headline before the article."""
    return next(
        (
            node
            for node in nodes[region.end - 1 :: -1]
            if node.tag == "h1" and not boilerplate_mask[node.place]
        ),
        None,
    )


def _has_boilerplate_name(node: Node) -> bool:
    if not node.attributes or node.tag in ("html", "body"):
        return False
    # Ignore the id of a heading or paragraph: it is an anchor derived from the element's text.
    names = node.attributes.get("class", "").split() + (
        [] if node.tag in PROSE_TAGS else [node.attributes.get("id", "")]
    )
    tokenized_names = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    ]
    return any(
        BOILERPLATE_KEYWORDS.intersection(tokens) and tokens[0] not in MODIFIER_PREFIXES
        for tokens in tokenized_names
    )


def _is_main(node: Node) -> bool:
    return node.tag == "main" or node.attributes.get("role") == "main"


def _is_link_heavy(node: Node) -> bool:
    return 2 * node.link_chars > node.chars


def _element_signature(node: Node) -> ElementSignature:
    """Return the (parent, tag, class) key shared by siblings that serve the same purpose."""
    return node.parent, node.tag, node.attributes.get("class")
