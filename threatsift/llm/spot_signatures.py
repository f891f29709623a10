"""SpotSigs (Theobald, Siddharth and Paepcke, SIGIR 2008), in built-in expressions only.

Common words occur in running prose, and rarely in menus or advertisements. A signature is such an
anchor with a chain of the content words that follow it, so a document's set of signatures describes
its prose and ignores what surrounds it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.llm.expressions import let
from threatsift.llm.tables import deduplicate_by_id
from threatsift.operators.graph import connected_components
from threatsift.operators.groups import GroupTable, HotKeys
from threatsift.operators.ordering import top_per_group
from threatsift.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_scoped,
)

# Articles, auxiliary verbs, conjunctions and prepositions of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an the this that it is are was were be been has have had do does did can will
    and or as of to in on at by for from with
    der die das den dem des ein eine ist sind war hat wird und oder als nicht sich
    zu mit von auf für im
    le la les un une est sont ont et ou que qui de du au à dans pour sur par
    el los las una es son ha y o se del al en con por para
    """.split())

_BUCKET_KEYS = ["signature", "band"]
# A head's margin is one part in so many of the overlap needed. No result depends on it.
_MARGIN_PARTS = 6
_LETTERS = r"\p{L}\p{M}\p{N}"
# What separates the entries of menus and tables, and so ends a stretch of running text.
_BREAKS = "\n\t|•·"
# The group holds a word. It is empty for all the breaks between two words together.
_TOKEN = f"([{_LETTERS}]+)|[{_BREAKS}][^{_LETTERS}]*"


def jaccard_similarity(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two sets of signatures."""
    return let(
        F.size(F.array_intersect(a, b)),
        lambda both: both / (F.size(a) + F.size(b) - both),
    )


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as one string, of 16 hexadecimal digits for each."""
    return F.array_join(
        F.transform(signatures, lambda one: F.lpad(F.hex(one), 16, "0")), ""
    )


def _indexes(values: Column) -> Column:
    """0, 1, ... for each value of an array; an empty one gives 0 alone."""
    return F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)))


@dataclass(frozen=True)
class _TokenizedText:
    """A text that is split only once, into ``tokens``: its words, and '' for a break.

    The content words are numbered from 0, and ``places`` says where each is among the tokens.
    Those that follow one another directly form a run; ``starts`` has each run's first number.
    """

    tokens: Column
    places: Column
    starts: Column

    def word(self, number: Column) -> Column:
        """A content word, or null beyond the last."""
        return F.get(self.tokens, F.get(self.places, number))

    def before(self, number: Column) -> Column:
        """The word of any kind before a content word, across a break; '' before the first."""
        near, far = (F.get(self.tokens, self.places[number] - back) for back in (1, 2))
        return F.coalesce(F.when(near != "", near), far, F.lit(""))

    def is_anchored(self, number: Column) -> Column:
        """Whether more than a break lies between a content word and the previous one."""
        place = self.places[number]
        previous = F.nvl(F.get(self.places, number - 1), F.lit(-1))
        return place - previous > F.when(
            F.get(self.tokens, place - 1) == "", 2
        ).otherwise(1)

    def run_length(self, run: Column) -> Column:
        """The number of words in a run."""
        return (
            F.nvl(F.get(self.starts, run + 1), F.size(self.places)) - self.starts[run]
        )

    def run_words(self, run: Column) -> Column:
        """The words of a run. Inside a lambda, ``slice`` would copy all tokens for each run."""
        first = self.places[self.starts[run]]
        places = F.sequence(first, first + self.run_length(run) - 1)
        return F.transform(places, lambda place: self.tokens[place])


@dataclass(frozen=True)
class SpotSigs:
    """Signatures of an anchor and ``chain`` content words, ``distance`` such words apart.

    Documents match if the Jaccard similarity of their signatures is at least ``percent``.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    chain: int = 4
    distance: int = 1
    percent: int = 75
    stretch: int = 10

    def __post_init__(self) -> None:
        if (
            min(self.chain, self.distance, self.stretch) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "chain, distance and stretch must be positive, and percent 1 to 100"
            )

    def signatures(self, text: Column) -> Column:
        """The sorted, distinct 64-bit signatures of a whole text; never none.

        Words are lowercase runs of letters, marks and digits. Of several anchors in a row the last
        counts, and a chain may be cut short by the end of the text. If no content word follows an
        anchor, a chain starts at every word. A text without content words, such as a null or empty
        one, is its own only signature.

        Prose in another language has no anchors, and a footer alone must not describe it. So in
        ``stretch`` or more words without an anchor or a break, a chain starts at every word too.
        """

        def of_content(tokens: Column, places: Column) -> Column:
            def chains(starts: Column) -> Column:
                prose = _TokenizedText(tokens, places, starts)
                return F.concat(self._anchored(prose), self._unanchored(prose))

            def starts_a_run(number: Column) -> Column:
                return (number == 0) | (places[number] > F.get(places, number - 1) + 1)

            found = let(F.filter(_indexes(places), starts_a_run), chains)
            itself = F.array(F.xxhash64(F.lit("whole text"), whole))
            distinct = F.sort_array(F.array_distinct(found))
            return F.when(F.size(places) > 0, distinct).otherwise(itself)

        def of_tokens(tokens: Column) -> Column:
            def is_content(place: Column) -> Column:
                return ~F.get(tokens, place).isin("", *self.anchors)

            content = F.filter(_indexes(tokens), is_content)
            return let(content, lambda places: of_content(tokens, places))

        whole = F.nvl(text.cast("string"), F.lit(""))
        return let(F.regexp_extract_all(F.lower(whole), F.lit(_TOKEN), 1), of_tokens)

    def length_partition(self, size: Column) -> Column:
        """A number that differs by at most one for the sizes of two matching sets."""
        return F.floor(F.ln(size) / (math.log(100 / self.percent) + 1e-9))

    def matches(self, a: Column, b: Column) -> Column:
        """Whether two sets match. They are intersected only if their lengths allow it."""
        sizes = F.size(a).cast("long"), F.size(b).cast("long")
        may_match = 100 * F.least(*sizes) >= self.percent * F.greatest(*sizes)
        both = F.size(F.array_intersect(a, b)).cast("long")
        return may_match & (
            (100 + self.percent) * both >= self.percent * (sizes[0] + sizes[1])
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Each ``doc_id`` with its ``n_signatures``, and as ``component_id`` the smallest id that
        a chain of matches leads to.

        No match is missed. Rows without an id are left out, and rows that share one count once,
        with their greatest text. Other columns are ignored, and an empty table gives no rows.
        """
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        return materialize_scoped(docs.sparkSession, lambda: self._classes(texts))

    def _anchored(self, prose: _TokenizedText) -> Column:
        """The chains that follow an anchor or, if there are none, those of all content words."""

        def signature(number: Column) -> Column:
            steps = range(self.distance - 1, self.chain * self.distance, self.distance)
            return F.xxhash64(
                prose.before(number), *(prose.word(number + n) for n in steps)
            )

        def or_all(anchored: Column) -> Column:
            return F.when(F.size(anchored) > 0, anchored).otherwise(
                _indexes(prose.places)
            )

        return F.transform(
            let(F.filter(prose.starts, prose.is_anchored), or_all), signature
        )

    def _unanchored(self, prose: _TokenizedText) -> Column:
        """The chains that follow each word of the long stretches without an anchor."""

        def chains(words: Column) -> Column:
            def signature(word: Column, place: Column) -> Column:
                steps = range(
                    self.distance, (self.chain + 1) * self.distance, self.distance
                )
                return F.xxhash64(
                    F.lit("stretch"), word, *(F.get(words, place + n) for n in steps)
                )

            return F.transform(words, signature)

        long = F.filter(
            _indexes(prose.starts), lambda run: prose.run_length(run) >= self.stretch
        )
        return F.flatten(F.transform(F.transform(long, prose.run_words), chains))

    def _classes(self, texts: DataFrame) -> DataFrame:
        signed = texts.select(
            "doc_id", self.signatures(F.col("text")).alias("signatures")
        )
        digest = "struct(xxhash64(0, signatures), xxhash64(1, signatures)) AS digest"
        signed, total = materialize_with_metrics(
            signed.selectExpr("*", "size(signatures) AS size", digest),
            docs=F.count("*"),
            entries=F.expr("nvl(sum(size), 0)"),
        )
        facts = F.min("doc_id").alias("node"), F.count("*").alias("copies")
        distinct = GroupTable(
            signed.groupBy("digest").agg(*facts), ["digest"], "copies", total["docs"]
        )
        sets = signed.selectExpr("doc_id AS node", "size", "signatures")
        hopeful = self._hopeful(sets, total["entries"]).join(
            distinct.table, "node", "left_semi"
        )
        sets, kept = materialize_with_metrics(
            sets.join(materialize(hopeful), "node", "left_semi"),
            entries=F.expr("nvl(sum(size), 0)"),
        )
        components = self._components(
            sets.drop("size"), self._index(sets, kept["entries"])
        )
        members = signed.selectExpr("doc_id", "digest", "size AS n_signatures")
        classes = distinct.table.join(components, "node", "left")
        return distinct.hand_out(members, classes, ["node", "component"]).selectExpr(
            "doc_id", "n_signatures", "nvl(component, node) AS component_id"
        )

    def _hopeful(self, sets: DataFrame, entries: int) -> DataFrame:
        """Each ``node`` that may have a match, judged by only the heads of the sorted sets.

        A head holds as many signatures as a match may lack, and a margin. So the smallest that two
        matching sets share, as many as the lesser margin, lie in both heads.
        """

        def overlap(size: str) -> str:
            """The least that a set shares with a match, and so the least size of that match."""
            return f"ceil({self.percent}L * {size} / 100)"

        def margin(size: str) -> str:
            return f"ceil({overlap(size)} / {_MARGIN_PARTS})"

        head = f"slice(signatures, 1, int(size - {overlap('size')} + {margin('size')}))"
        shared = _find_shared_signatures(
            sets.withColumn("signatures", F.expr(head)), entries
        )
        counted = shared.groupBy("node", "size").count()
        return counted.filter(f"count >= {margin(overlap('size'))}").select("node")

    def _index(self, sets: DataFrame, entries: int) -> DataFrame:
        """Buckets by signature and two adjacent length partitions; matching sets share one.

        A set is listed only under its rarest signatures: once too few are left, it cannot match.
        Those left also give its ``reach``, the size of the largest set that it can match without
        sharing a rarer signature (the positional filter of Xiao et al., WWW 2008).
        """
        left = "row_number() OVER (PARTITION BY node ORDER BY sets DESC, signature)"
        rarest = _find_shared_signatures(sets, entries).withColumn("left", F.expr(left))
        own = self.length_partition(F.col("size"))
        reach = F.expr(
            f"{100 + self.percent}L * left DIV {self.percent} - size AS reach"
        )
        return rarest.filter(f"100L * left >= {self.percent}L * size").select(
            "node",
            "size",
            reach,
            "signature",
            F.explode(F.array(own, own + 1)).alias("band"),
        )

    def _components(self, sets: DataFrame, index: DataFrame) -> DataFrame:
        """Connect the matching sets, without comparing two that are connected already.

        In each pass, every bucket picks pivots inside and outside its largest component, compares
        them with its members of other components, and lets them go. Those that reach furthest for
        their size go first, as they match the most. A group of near-copies therefore takes a few
        comparisons per member. Each pass picks eight times as many pivots.
        """
        components = sets.selectExpr("node", "node AS component").filter("false")
        order = [F.expr("size / reach"), F.xxhash64("node"), "node"]
        for passes in count():
            placed = index.join(components, "node", "left")
            members, total = materialize_with_count(
                placed.withColumn("component", F.nvl("component", "node"))
            )
            buckets = self._open_buckets(members, total)
            if buckets.table.isEmpty():
                return components
            members = materialize(
                buckets.hot.join(members, buckets.table, _BUCKET_KEYS)
                .filter("reach >= least_size AND size <= most_reach")
                .selectExpr(*members.columns, "component = largest AS is_inside")
            )
            sides = [*_BUCKET_KEYS, "is_inside"]
            pivots = materialize(
                top_per_group(members, sides, order, 8**passes, "place", salt_by="node")
            )
            guests = pivots.selectExpr(
                *_BUCKET_KEYS, "struct(node, size, reach, component) AS guest"
            )
            found = self._matching(
                sets, buckets.hot.join(members, guests, _BUCKET_KEYS)
            )
            components = _merge_components(components, found)
            index = members.select(index.columns).join(
                pivots, ["node", *_BUCKET_KEYS], "left_anti"
            )

    def _open_buckets(self, members: DataFrame, total: int) -> GroupTable:
        """The buckets in which two components may still be joined.

        The smaller set of a match reaches its own size, so each member needs a partner like that,
        and ``least_size`` and ``most_reach`` are theirs. Two sets of the lower length partition
        meet in the band below as well, so they alone keep no bucket open.
        """
        parts = members.groupBy(*_BUCKET_KEYS, "component").agg(
            F.expr("count(*) AS members"),
            F.expr("max(size) AS most_size"),
            F.expr("min(size) FILTER (WHERE reach >= size) AS least_size"),
            F.expr("max(reach) FILTER (WHERE reach >= size) AS most_reach"),
        )
        buckets = parts.groupBy(*_BUCKET_KEYS).agg(
            F.expr("max(struct(members, component)).component AS largest"),
            F.expr("count(*) AS parts"),
            F.expr("sum(members) AS members"),
            F.expr("max(most_size) AS most_size"),
            F.expr("min(least_size) AS least_size"),
            F.expr("max(most_reach) AS most_reach"),
        )
        divided = buckets.filter("parts > 1 AND least_size IS NOT NULL")
        needed = divided.filter(
            self.length_partition(F.col("most_size")) == F.col("band")
        )
        return GroupTable(needed, _BUCKET_KEYS, "members", total)

    def _matching(self, sets: DataFrame, meetings: DataFrame) -> DataFrame:
        """The components ``a`` and ``b`` of each member and guest that match."""
        pairs, total = materialize_with_count(
            meetings.filter("component != guest.component")
            .filter("size <= guest.reach AND guest.size <= reach")
            .selectExpr(
                "least(node, guest.node) AS a",
                "greatest(node, guest.node) AS b",
                "least(component, guest.component) AS low",
                "greatest(component, guest.component) AS high",
            )
            .distinct()
        )
        busy = HotKeys.of(pairs, total, "a", "b")
        pairs = busy.join(pairs, sets.toDF("a", "of_a"), ["a"])
        pairs = busy.join(pairs, sets.toDF("b", "of_b"), ["b"])
        matching = pairs.filter(self.matches(F.col("of_a"), F.col("of_b")))
        return matching.selectExpr("low AS a", "high AS b").distinct()


def _find_shared_signatures(sets: DataFrame, entries: int) -> DataFrame:
    """Each ``node`` and ``size`` with every ``signature`` of it that several ``sets`` have."""
    listed = sets.selectExpr("node", "size", "explode(signatures) AS signature")
    counts = (
        listed.groupBy("signature").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    repeated = GroupTable(counts, ["signature"], "sets", entries)
    return repeated.hot.join(listed, repeated.table, ["signature"])


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Each linked ``node`` with its ``component``, after links between components or lone nodes."""
    joined = materialize(connected_components(links, edges_per_task=0))
    large = HotKeys.of(components, components.count(), "component")
    moved = large.join(
        components, joined.toDF("component", "joint"), ["component"], "left"
    )
    moved = moved.selectExpr("node", "nvl(joint, component) AS component")
    return materialize(moved.union(joined).distinct())
