"""Extract the main text of web pages using wrapper induction.

Each host's pages are aligned to build a wrapper. Text that appears at the same position on nearly all pages is
boilerplate, as is a container that only rotates through a few texts. Positions where the text varies are content
slots. A page's article is the element that contains most of the variable text.

Induction covers every page, slot and text. Pages with the same host and tree structure share a layout. Layouts are
merged hierarchically in groups of bounded size, so a host of any size is distributed across tasks, and subtrees that
do not fit in one wrapper are merged into additional ones. This assigns every slot a position ID (`place`), by which
Spark aggregates the text counts.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barsignals.llm import arrays, wrappers
from barsignals.llm.frames import is_broadcastable, skew_aware_join, workspace
from barsignals.llm.html_tree import PROSE_TAGS, TEXT, Node, parse_page
from barsignals.llm.wrappers import Slot
from barsignals.sources.scratch import materialize

# Text is boilerplate if it fills its slot on this fraction of the slot's pages, given enough pages to rule out chance.
CONSTANT_SHARE = 0.8
MIN_PAGES_ALONE, MIN_PAGES_AMONG_VARYING = 2, 5
# A list or container is a menu if less than this fraction of its text is outside links.
MIN_OWN_SHARE = 0.3
# The article search descends into an element that contains more than this fraction of the variable text.
MAIN_SHARE = 0.5
# A container of links still counts as a menu if its title is shorter than this many characters.
MENU_TITLE_CHARS = 40
BOX_TAGS = ("div", "section")
MERGE_WIDTH = 256
SLOTS_PER_BATCH = 50_000
HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

# Per-slot arrays follow the tree's traversal order, which also defines each slot's `number`.
_SLOTS_TYPE = pa.list_(
    pa.struct({"own_chars": pa.int64(), "texts": pa.list_(pa.string())})
)
_OUTLINES_SCHEMA = "host string, page long, part long, shape binary, slots array<struct<own_chars long, texts array<string>>>"
_ALIGNED_SCHEMA = pa.schema(
    {
        "layout": pa.int64(),
        "numbers": pa.list_(pa.int32()),
        "places": pa.list_(pa.int64()),
        "scope": pa.int64(),
        "shape": pa.binary(),
    }
)


def extract_main_text(pages: DataFrame, merge_width: int = MERGE_WIDTH) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and its `n_chars` for each row of `page_id`, `url` and `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. A null or empty page yields an empty string. Duplicate articles count as one page during induction. For a
    page with no host, or the only page on its host, boilerplate is detected from the markup alone.
    Returns one row per input row, even for null or duplicate IDs. Other columns are ignored; empty input is allowed.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", HOST_PATTERN, 1)), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), "url", "html", host.alias("host")
    )
    # Give pages excluded from induction different join keys to avoid skew.
    join_key = (
        "if(host IS NULL OR html IS NULL, xxhash64(page_id, url), xxhash64(host, html))"
    )
    rows = rows.withColumn("page", F.expr(join_key))
    page_layouts, layout_wrappers = _learn_layouts(
        rows.select("host", "page", "html").dropna(subset=["host", "html"]), merge_width
    )
    salt = F.struct("page_id", "url")
    wrapper_bytes = F.length("wrapper")
    if is_broadcastable(layout_wrappers, wrapper_bytes):
        joined = skew_aware_join(rows, page_layouts, "page", salt, "left").join(
            F.broadcast(layout_wrappers), "layout", "left"
        )
    else:
        page_wrappers = materialize(
            skew_aware_join(
                page_layouts,
                layout_wrappers,
                "layout",
                "page",
                extra_bytes=wrapper_bytes,
            ),
            "page-wrappers",
        )
        joined = skew_aware_join(
            rows, page_wrappers, "page", salt, "left", wrapper_bytes
        )
    joined = joined.select("page_id", "url", "html", "wrapper")
    texts = joined.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(page: Node, wrapper: Slot | None) -> str:
    """Extract the article text from a parsed page using its host's wrapper."""
    aligned = _AlignedPage(page, wrapper)
    article_nodes = {
        node
        for slot in aligned.article()
        for descendant in slot.walk()
        for node in descendant.nodes
    }
    return "\n\n".join(
        node.text
        for node in page.walk()
        if node in aligned.varying and node in article_nodes
    )


class _AlignedPage:
    """A page's slots, aligned with those of its host's wrapper.

    Attributes:
        varying: The page's text nodes that are neither boilerplate nor part of a menu.
        weights: The average amount of such text per page in each slot's subtree.
    """

    def __init__(self, page: Node, wrapper: Slot | None):
        self.root = wrappers.build_page_wrapper([page])
        matches = wrappers.match_trees(wrapper, self.root) if wrapper else []
        self.partners = {
            page_slot: wrapper_slot
            for wrapper_slot, page_slot in matches
            if wrapper_slot.pages > 1
        }
        self.varying: set[Node] = set()
        self.weights: dict[Slot, float] = defaultdict(float)
        self._weigh(self.root, self.root)

    def article(self) -> list[Slot]:
        """Return the content slots of the innermost element that contains most of the variable text.

        If they have no headline, the closest preceding one is prepended.
        """
        slot, headlines = self.root, []
        while (main_child := self._main_child(slot)) and not self._is_part_of_article(
            main_child, slot
        ):
            headlines += self._headlines(
                slot.children[: slot.children.index(main_child)]
            )
            slot = main_child
        parts = [
            child
            for child in slot.children
            if not (main_child and self._is_appendix(child, main_child, slot))
        ]
        return parts if self._headlines(parts) else headlines[-1:] + parts

    def _weigh(self, slot: Slot, parent: Slot) -> float:
        if slot.label == TEXT:
            wrapper_slot = self.partners.get(slot, slot)
            constant_hashes = _find_constant_texts(wrapper_slot)
            content = [
                node
                for node in slot.nodes
                if not constant_hashes
                or wrappers.text_hash(node.text) not in constant_hashes
            ]
            if content and not (
                parent.tag in BOX_TAGS and _has_rotating_text(wrapper_slot)
            ):
                self.varying.update(content)
                self.weights[slot] = wrapper_slot.own_chars / wrapper_slot.pages
        elif not _is_menu(slot):
            self.weights[slot] = sum(
                self._weigh(child, slot) for child in slot.children
            )
        return self.weights[slot]

    def _main_child(self, slot: Slot) -> Slot | None:
        candidates = (
            child
            for child in slot.children
            if self.weights[child] > MAIN_SHARE * self.weights[slot]
        )
        return None if slot.tag == "article" else next(candidates, None)

    def _is_part_of_article(self, slot: Slot, parent: Slot) -> bool:
        """Return whether the slot is prose, or one of several sections or text blocks, rather than their container."""

        def signature(target: Slot) -> tuple[str, bool]:
            return target.label, target.label == "section" or all(
                child.label == TEXT for child in target.children
            )

        has_similar_sibling = (
            signature(slot)[1]
            and sum(
                signature(sibling) == signature(slot) for sibling in parent.children
            )
            > 1
        )
        is_table_in_prose = slot.tag == "table" and any(
            sibling.tag == "p" and self.weights[sibling] for sibling in parent.children
        )
        return (
            slot.tag == TEXT
            or slot.tag in PROSE_TAGS
            or len(slot.nodes) > 1
            or has_similar_sibling
            or is_table_in_prose
        )

    def _is_appendix(self, slot: Slot, prose: Slot, parent: Slot) -> bool:
        """Return whether the slot is a container the host puts after its article bodies, such as a comments section."""
        slot_pages, parent_pages = (
            self.partners.get(page_slot, page_slot).pages
            for page_slot in (slot, parent)
        )
        if (
            slot.tag not in BOX_TAGS
            or prose.tag != "p"
            or slot_pages < max(MIN_PAGES_AMONG_VARYING, parent_pages / 2)
        ):
            return False
        siblings = parent.nodes[0].children
        return siblings.index(slot.nodes[0]) > siblings.index(prose.nodes[-1])

    def _headlines(self, slots: list[Slot]) -> list[Slot]:
        h1_slots = (
            descendant
            for slot in slots
            for descendant in slot.walk()
            if descendant.tag == "h1"
        )
        return [
            slot
            for slot in h1_slots
            if not self.varying.isdisjoint(slot.nodes[0].walk())
        ]


def _find_constant_texts(slot: Slot) -> set[str]:
    constant_hashes = {
        text_hash
        for text_hash, n_pages in slot.texts.items()
        if n_pages >= CONSTANT_SHARE * slot.pages
    }
    min_pages = (
        MIN_PAGES_ALONE
        if sum(map(slot.texts.get, constant_hashes)) == slot.blocks
        else MIN_PAGES_AMONG_VARYING
    )
    return constant_hashes if slot.pages >= min_pages else set()


def _has_rotating_text(slot: Slot) -> bool:
    """Return whether a slot has about one text block per page, nearly always repeated in that slot on other pages."""
    n_repeats = slot.other_repeats + sum(
        n_pages for n_pages in slot.texts.values() if n_pages > 1
    )
    return (
        MIN_PAGES_AMONG_VARYING <= slot.pages > slot.blocks / 2
        and n_repeats >= CONSTANT_SHARE * slot.blocks
    )


def _is_menu(slot: Slot) -> bool:
    if slot.tag not in (*BOX_TAGS, "ul", "ol", "table", "td"):
        return False
    leaves = [
        node
        for descendant in slot.walk()
        if descendant.label == TEXT
        for node in descendant.nodes
    ]
    unlinked = [
        leaf for leaf in leaves if leaf.own_chars >= MIN_OWN_SHARE * len(leaf.text)
    ]
    return not unlinked or (
        len(leaves) > 2
        and unlinked == leaves[:1]
        and len(leaves[0].text) < MENU_TITLE_CHARS
    )


def _learn_layouts(pages: DataFrame, merge_width: int) -> tuple[DataFrame, DataFrame]:
    """Return the `layout` of each `page` and the `wrapper` of each layout (its tree with host-wide counts)."""
    with workspace(pages.sparkSession) as materialize_result:
        outlines = pages.mapInArrow(_extract_outlines, _OUTLINES_SCHEMA).withColumn(
            "layout", F.xxhash64("host", "shape")
        )
        outlines, fanout = materialize(outlines, "outlines"), F.count("*").alias(
            "fanout"
        )
        layouts = outlines.groupBy(
            "layout", "host", "shape", F.size("slots").alias("size")
        ).agg(fanout)
        layouts = materialize(layouts, "layouts")
        positions = _assign_slot_positions(layouts, merge_width)
        position_counts = _count_texts(
            _select_article_slots(outlines, layouts, positions), positions
        )
        slot_counts = skew_aware_join(
            positions,
            position_counts,
            "place",
            "layout",
            extra_bytes=48 * F.size("texts"),
        )
        slot_struct = F.struct(
            "number", "pages", "blocks", "own_chars", "texts", "other_repeats"
        )
        layout_counts = layouts.join(
            slot_counts.groupBy("layout").agg(
                F.collect_list(slot_struct).alias("counts")
            ),
            "layout",
            "left",
        )
        layout_counts = layout_counts.select("layout", "fanout", "shape", "counts")
        layout_wrappers = layout_counts.mapInArrow(
            _fill_in_counts, "layout long, fanout long, wrapper binary"
        )
        page_layouts = outlines.groupBy("page").agg(
            F.min("layout").alias("layout"), fanout
        )
        return materialize_result(page_layouts, "page-layouts"), materialize_result(
            layout_wrappers, "wrappers"
        )


def _assign_slot_positions(layouts: DataFrame, merge_width: int) -> DataFrame:
    """Assign each slot, keyed by `layout` and `number`, a position ID (`place`) shared by all slots aligned with it.

    The trees in a scope are merged into one wrapper, starting with one scope per host. Unmatched subtrees are
    grouped into smaller scopes by parent and label until every slot has a position.
    """
    trees = layouts.selectExpr(
        "layout", "sequence(0, size - 1) AS numbers", "xxhash64(host) AS scope", "shape"
    )
    position_dfs = []
    while not position_dfs or not trees.isEmpty():
        scope_wrappers = _induce_wrappers(
            trees.selectExpr("scope", "layout AS part", "shape AS wrapper"), merge_width
        )
        joined = skew_aware_join(
            trees, scope_wrappers, "scope", "layout", "left", F.length("wrapper")
        )
        aligned = materialize(
            joined.mapInArrow(_align_batches, from_arrow_schema(_ALIGNED_SCHEMA)),
            "aligned",
        )
        position_dfs.append(
            aligned.selectExpr(
                "layout", "inline(arrays_zip(numbers, places)) AS (number, place)"
            )
        )
        trees = aligned.where("places IS NULL").drop("places")
    return reduce(DataFrame.union, position_dfs)


def _induce_wrappers(trees: DataFrame, merge_width: int) -> DataFrame:
    """Return the merged `wrapper` and tree count (`fanout`) for each `scope` with more than one tree."""
    pending = trees.withColumn("trees", F.lit(1))
    completed = []
    while not completed or not pending.isEmpty():
        counts = pending.groupBy("scope").agg(F.count("*").alias("fanout"))
        counts = counts if completed else counts.where("fanout > 1")
        scopes = materialize(
            counts.withColumn("groups", F.ceil(F.col("fanout") / merge_width)), "scopes"
        )
        bucketed = skew_aware_join(pending, scopes, "scope", "part").withColumn(
            "group", F.expr("pmod(part, groups)")
        )
        merged = bucketed.groupBy("scope", "group").applyInArrow(
            _merge_wrappers,
            "scope long, part long, groups long, wrapper binary, trees long",
        )
        merged = materialize(merged, "wrappers")
        completed.append(
            merged.where("groups = 1").selectExpr("scope", "wrapper", "trees AS fanout")
        )
        pending = merged.where("groups > 1").drop("groups")
    return reduce(DataFrame.union, completed)


def _select_article_slots(
    outlines: DataFrame, layouts: DataFrame, positions: DataFrame
) -> DataFrame:
    """Deduplicate pages by article and return the `place`, `own_chars` and `texts` of each slot."""
    articles = outlines.groupBy("host", "part").agg(
        F.min(F.struct("layout", "slots")).alias("first")
    )
    layout_positions = positions.groupBy("layout").agg(
        F.expr("sort_array(collect_list(struct(number, place))).place AS places")
    )
    layout_positions = materialize(
        layout_positions.join(layouts.select("layout", "fanout"), "layout"), "places"
    )
    joined = skew_aware_join(
        articles.select("part", "first.*"),
        layout_positions,
        "layout",
        "part",
        extra_bytes=8 * F.size("places"),
    )
    slots = joined.selectExpr("inline(arrays_zip(places, slots)) AS (place, slot)")
    return materialize(slots.select("place", "slot.*"), "article-slots")


def _count_texts(slots: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute exact counts for each `place` shared by multiple articles, with its layout count as `fanout`.

    Only texts frequent enough to be constant are listed individually, so a row is about the size of one page's slot.
    """
    totals = slots.groupBy("place").agg(
        F.count("*").alias("pages"),
        F.sum(F.size("texts")).alias("blocks"),
        F.sum("own_chars").alias("own_chars"),
    )
    totals = materialize(totals.where("pages > 1"), "place-totals")
    text_counts = (
        slots.select("place", F.explode("texts").alias("text"))
        .groupBy("place", "text")
        .count()
    )
    text_counts = skew_aware_join(
        text_counts.where("count > 1"),
        totals.withColumnRenamed("blocks", "fanout"),
        "place",
        "text",
    )
    is_frequent = F.col("count") >= CONSTANT_SHARE * F.col("pages")
    text_stats = text_counts.groupBy("place").agg(
        F.collect_list(F.when(is_frequent, F.struct("text", "count"))).alias("texts"),
        F.sum(F.when(~is_frequent, F.col("count"))).alias("other_repeats"),
    )
    counts = totals.join(text_stats, "place", "left").withColumn(
        "texts", F.coalesce("texts", F.array())
    )
    fanouts = positions.groupBy("place").agg(F.count("*").alias("fanout"))
    return materialize(
        counts.fillna(0, "other_repeats").join(fanouts, "place"), "place-counts"
    )


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's `shape`, the contents of its `slots`, and a hash (`part`) shared by duplicate articles."""
    for batch in arrays.split_batches_by_size(batches, "html"):
        signatures, shapes, slots = [], [], []
        for html in batch["html"].to_pylist():
            wrapper = wrappers.build_page_wrapper([parse_page(html)])
            signatures.append(_article_signature(wrapper))
            shapes.append(wrappers.dumps(wrappers.shape(wrapper)))
            slots.append(
                [(slot.own_chars, list(slot.texts)) for slot in wrapper.walk()]
            )
        article_hashes = arrays.hash_strings(pa.array(signatures)).view("int64")
        outlines = {
            "part": article_hashes,
            "shape": shapes,
            "slots": pa.array(slots, _SLOTS_TYPE),
        }
        yield pa.record_batch(
            {"host": batch["host"], "page": batch["page"], **outlines}
        )


def _article_signature(wrapper: Slot) -> str:
    """Build a deduplication key from the text hashes of the headlines, largest slot and largest paragraph slot.

    The paragraphs distinguish articles when the largest slot is a long list shared across the host.
    """
    slots = list(wrapper.walk())
    headlines = [child for slot in slots if slot.tag == "h1" for child in slot.children]
    paragraphs = [child for slot in slots if slot.tag == "p" for child in slot.children]
    largest = [
        max(candidates, key=lambda slot: slot.own_chars)
        for candidates in (slots, paragraphs)
        if candidates
    ]
    return " ".join(
        text_hash for slot in headlines + largest for text_hash in slot.texts
    )


def _merge_wrappers(group: pa.Table) -> pa.Table:
    """Merge a group's wrappers into one, which is the final wrapper if this is the scope's only group."""
    wrapper = reduce(
        wrappers.merge,
        (wrappers.loads(data.as_py()) for data in group.sort_by("part")["wrapper"]),
    )
    scope, group_id, n_groups = (
        group[name][0].as_py() for name in ("scope", "group", "groups")
    )
    data = wrappers.dumps(wrapper)
    n_trees = sum(group["trees"].to_pylist())
    return pa.Table.from_pylist(
        [
            {
                "scope": scope,
                "part": group_id,
                "groups": n_groups,
                "wrapper": data,
                "trees": n_trees,
            }
        ]
    )


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    load_wrapper = lru_cache(maxsize=128)(wrappers.loads)
    for batch in arrays.split_batches_by_size(batches, "numbers", SLOTS_PER_BATCH):
        rows = [
            row
            for tree in batch.to_pylist()
            for row in _align_tree(tree, load_wrapper(tree["wrapper"] or tree["shape"]))
        ]
        yield pa.RecordBatch.from_pylist(rows, _ALIGNED_SCHEMA)


def _align_tree(tree: dict, wrapper: Slot) -> Iterator[dict]:
    """Yield a row with the `places` of slots that match the wrapper, then the unmatched subtrees in smaller scopes."""
    root = wrappers.loads(tree["shape"])
    layout = tree["layout"]
    slot_numbers = dict(zip(root.walk(), tree["numbers"]))
    wrapper_numbers = {slot: number for number, slot in enumerate(wrapper.walk())}
    matches = {
        slot: wrapper_slot for wrapper_slot, slot in wrappers.match_trees(wrapper, root)
    }
    positions = {
        slot: _scoped_id(tree["scope"], wrapper_numbers[wrapper_slot])
        for slot, wrapper_slot in matches.items()
    }
    new_positions = {
        slot_numbers[slot]: position
        for slot, position in positions.items()
        if slot_numbers[slot] is not None
    }
    yield {
        "layout": layout,
        "numbers": list(new_positions),
        "places": list(new_positions.values()),
    }
    for parent, siblings in wrappers.find_unmatched_subtrees(matches):
        # The parent already has a position. Include it without a number, only as a common root for the siblings.
        shape = wrappers.dumps(Slot(parent.label, children=siblings))
        subtree_numbers = [
            None,
            *(slot_numbers[slot] for child in siblings for slot in child.walk()),
        ]
        yield {
            "layout": layout,
            "numbers": subtree_numbers,
            "scope": _scoped_id(positions[parent], siblings[0].label),
            "shape": shape,
        }


def _scoped_id(parent_id: int, name: int | str) -> int:
    return xxhash.xxh3_64_intdigest(f"{parent_id} {name}") - 2**63


def _fill_in_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        serialized_wrappers = []
        for shape, counts in zip(batch["shape"], batch["counts"]):
            slots = list(wrappers.loads(shape.as_py()).walk())
            for stats in counts.as_py() or []:
                slot = slots[stats["number"]]
                slot.pages, slot.blocks, slot.own_chars = (
                    stats["pages"],
                    stats["blocks"],
                    stats["own_chars"],
                )
                slot.texts = {entry["text"]: entry["count"] for entry in stats["texts"]}
                slot.other_repeats = stats["other_repeats"]
            serialized_wrappers.append(wrappers.dumps(slots[0]))
        yield batch.select(["layout", "fanout"]).append_column(
            "wrapper", pa.array(serialized_wrappers, pa.binary())
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    load_wrapper = lru_cache(maxsize=128)(wrappers.loads)
    for batch in arrays.split_batches_by_size(batches, "html"):
        texts = [
            extract_article_text(parse_page(html), wrapper and load_wrapper(wrapper))
            for html, wrapper in zip(
                batch["html"].to_pylist(), batch["wrapper"].to_pylist()
            )
        ]
        yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts))
