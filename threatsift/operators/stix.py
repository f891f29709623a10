"""STIX 2.1 objects and bundles as DataFrames, with one column per object property."""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.functions.indicators import build_typed_indicators
from threatsift.functions.levels import confidence
from threatsift.functions.stix import (
    ID_NAMESPACE,
    OBJECT_TYPE,
    PROPERTY_TYPES,
    build_indicator_name,
    build_indicator_pattern,
    stix_id,
)
from threatsift.functions.times import as_utc
from threatsift.operators.dataset import with_unpacked_lists
from threatsift.operators.ordering import number_rows
from threatsift.sources.scratch import materialize

# Fixed because STIX requires an immutable creation time per id, and ids are reused across exports.
_CREATED = "2020-01-01T00:00:00.000Z"
_REPORTS_PER_INDEX = 2_000
_ACTOR_TRAITS = {
    "sophistication": "'intermediate'",
    "resource_level": "'organization'",
    "primary_motivation": "'unknown'",
}


@dataclass(frozen=True)
class Producer:
    """The publisher of the threat intelligence. ``platform`` is used in names and labels."""

    platform: str = "Chat"
    name: str = ""

    def __post_init__(self) -> None:
        if not self.name:
            object.__setattr__(self, "name", f"{self.platform} Threat Intelligence")

    @property
    def identity_id(self) -> str:
        """The producer's STIX identity id, derived only from its name."""
        return f"identity--{uuid.uuid5(ID_NAMESPACE, f'identity|{self.name}')}"

    @property
    def identity_json(self) -> str:
        """The identity object as JSON. Timestamps are fixed, so it is identical in every bundle."""
        identity = {
            "type": "identity",
            "spec_version": "2.1",
            "id": self.identity_id,
            "created": _CREATED,
            "modified": _CREATED,
            "name": self.name,
            "identity_class": "organization",
        }
        return json.dumps(identity, separators=(",", ":"))


def explode_iocs(records: DataFrame) -> DataFrame:
    """Explode stored records into one row per IOC, with ``position``, ``kind`` and ``value``."""
    exploded = with_unpacked_lists(records).select(
        "*", F.posexplode(build_typed_indicators())
    )
    return exploded.selectExpr(
        "* EXCEPT (urls, ip_addresses, hashes, pos, col)", "pos AS position", "col.*"
    )


def indicators(dated_records: DataFrame, key_col: str = "row_id") -> DataFrame:
    """Build one indicator per IOC occurrence, with an id derived from ``key_col`` and position."""
    occurrences = explode_iocs(dated_records)
    return occurrences.select(
        key_col, "position", *_indicator_columns(key_col), "channel_name"
    )


def _indicator_columns(key_col: str) -> list[Column]:
    return [
        stix_id("indicator", "position", key_col).alias("indicator_id"),
        build_indicator_name().alias("name"),
        build_indicator_pattern().alias("pattern"),
        F.expr("ts AS valid_from"),
        confidence("compound").alias("confidence"),
    ]


def build_actors_and_campaigns(
    dated_records: DataFrame, campaign_is_source: bool = False
) -> DataFrame:
    """Build each channel's threat actor, a campaign spanning its messages, and their relationship.

    The relationship runs from the actor to the campaign. ``campaign_is_source`` reverses it to the
    direction that the STIX standard defines for ``attributed-to``.
    """
    time_ranges = (
        dated_records.filter("channel_name != ''")
        .groupBy(F.expr("channel_name AS actor_name"))
        .agg(F.expr("min(ts) AS first_seen"), F.expr("max(ts) AS last_seen"))
    )
    id_types = {
        "actor_id": "threat-actor",
        "campaign_id": "campaign",
        "relationship_id": "relationship",
    }
    source, target = (
        ("campaign_id", "actor_id")
        if campaign_is_source
        else ("actor_id", "campaign_id")
    )
    return time_ranges.withColumns(
        {
            name: stix_id(object_type, "actor_name")
            for name, object_type in id_types.items()
        }
    ).selectExpr(
        "actor_name",
        *(f"{value} AS {trait}" for trait, value in _ACTOR_TRAITS.items()),
        "'Campaign - ' || actor_name AS campaign_name",
        "first_seen",
        "last_seen",
        "'unknown' AS objective",
        "'attributed-to' AS relationship_type",
        "relationship_id",
        f"{source} AS source_ref",
        f"{target} AS target_ref",
        "actor_id",
        "campaign_id",
    )


@dataclass(frozen=True)
class Publication:
    """A single STIX export, with its producer, publication time and summary report text."""

    published: datetime
    producer: Producer = Producer()
    description: str | None = None
    campaign_is_source: bool = False
    title: str = "Summary"

    def objects(self, dated_records: DataFrame, key_col: str) -> DataFrame:
        """Build one row per indicator, actor, campaign and relationship.

        Each row has the ``object``, its ``channel_name`` and an ``anchor`` grouping key. Objects
        that reference each other share an ``anchor`` and belong in the same bundle.
        """
        indicator_rows = indicators(dated_records, key_col)
        actors = build_actors_and_campaigns(dated_records, self.campaign_is_source)
        indicator_objects = indicator_rows.select(
            "channel_name", "indicator_id", self.indicator()
        )
        channel_objects = actors.select(
            "actor_name", "actor_id", F.explode(self._channel_objects())
        )
        return indicator_objects.toDF("channel_name", "anchor", "object").union(
            channel_objects
        )

    def bundles(
        self,
        objects: DataFrame,
        bundle_count: int,
        reports_per_index: int = _REPORTS_PER_INDEX,
    ) -> DataFrame:
        """Hash-partition :meth:`objects` into self-contained bundles; there is always at least one.

        Each bundle also gets the identity and a report referencing its other objects. For a single
        bundle, that is the summary report. A list of all ids would not fit in one task, so multiple
        bundles each get their own report. The summary, in an extra bundle, references those reports,
        via index reports if there are too many. Every object is thus reachable from the summary.
        """
        spark = objects.sparkSession
        title = F.lit(f"{self.producer.name} {self.title}")
        bucketed = objects.selectExpr(
            f"pmod(xxhash64(anchor), {bundle_count}) AS bundle_no", "object"
        )
        with_placeholders = bucketed.union(
            spark.range(bundle_count).selectExpr("id", "NULL")
        )
        content = F.expr("sort_array(collect_set(object)) AS content")
        parts = (
            with_placeholders.groupBy("bundle_no")
            .agg(content)
            .selectExpr("*", "0 AS level")
        )
        parts = parts.withColumn("below", F.array().cast("array<string>"))
        part_report_id = stix_id("report", F.lit("part"), "level", "bundle_no", title)
        level = 0
        while bundle_count > 1:
            children = spark.range(bundle_count).selectExpr(
                "id AS bundle_no", f"{level} AS level"
            )
            indexes = children.groupBy(
                F.expr(f"bundle_no DIV {reports_per_index} AS index_no")
            ).agg(F.sort_array(F.collect_list(part_report_id)).alias("below"))
            level = level + 1
            bundle_count = math.ceil(bundle_count / reports_per_index)
            parts = parts.union(
                indexes.selectExpr("index_no", "array()", str(level), "below")
            )

        is_summary = F.col("level") == level
        published_at = F.lit(as_utc(self.published).isoformat())
        return self._wrap(
            parts,
            stix_id("bundle", "level", "bundle_no", published_at, title),
            F.when(is_summary, stix_id("report", title)).otherwise(part_report_id),
            part=F.when(
                ~is_summary, F.format_string(", part %d.%d", "level", "bundle_no")
            ),
            refs="concat(content.id, below)",
        )

    def inventory(self, objects: DataFrame) -> DataFrame:
        """Return one row per object in :meth:`bundles`; relationships use their channel's name."""
        shared_objects = self.bundles(objects.limit(0), 1).selectExpr(
            "NULL", "explode(objects)"
        )
        return (
            objects.select("channel_name", "object")
            .union(shared_objects)
            .selectExpr(
                "object.id AS object_id",
                "object.type AS object_type",
                "nvl(object.name, channel_name) AS name",
                "object.pattern",
                "object.confidence",
                "nvl(object.first_seen, object.valid_from) AS first_seen",
                "object.last_seen",
                "object.description",
            )
        )

    def channel_bundles(
        self, dated_records: DataFrame, max_indicators: int = 100
    ) -> DataFrame:
        """Build self-contained per-channel bundles with at most ``max_indicators`` indicators each.

        A channel's indicators are ordered by ``row_id`` and ``position``. Each bundle's report has
        a label such as ``bundle-0``, giving its index among the channel's bundles.
        """
        actors = materialize(
            build_actors_and_campaigns(dated_records, self.campaign_is_source)
        )
        channel_iocs = explode_iocs(
            dated_records.filter("channel_name != ''")
        ).selectExpr(
            "channel_name AS actor_name",
            "row_id",
            "position",
            "kind",
            "value",
            "ts",
            "compound",
        )
        # A null placeholder gives every actor at least one bundle. An outer join would too, but
        # Spark could then neither broadcast the actors nor split a skewed channel's partition.
        bundle_contents = (
            number_rows(
                channel_iocs, ["row_id", "position"], "place", ["actor_name"], start=0
            )
            .select("actor_name", "place", *_indicator_columns("row_id"))
            .withColumn("object", self.indicator())
            .selectExpr("actor_name", "struct(place, object) AS entry")
            .union(actors.selectExpr("actor_name", "NULL"))
            .groupBy(
                "actor_name",
                F.expr(f"nvl(entry.place, 0) DIV {max_indicators} AS bundle_no"),
            )
            .agg(F.expr("sort_array(collect_list(entry)).object AS content"))
            .join(actors, "actor_name")
            .withColumn("content", F.concat(self._channel_objects(), "content"))
        )
        ids = (
            stix_id(object_type, "bundle_no", "actor_name")
            for object_type in ("bundle", "report")
        )
        return self._wrap(bundle_contents, *ids, "'bundle-' || bundle_no")

    def _wrap(
        self,
        bundle_contents: DataFrame,
        bundle_id: Column,
        report_id: Column,
        *labels: str,
        part: Column | None = None,
        refs: str = "content.id",
    ) -> DataFrame:
        """Bundle each row's ``content`` with the identity and a report referencing ``refs``.

        A non-null ``part`` is appended to the report name, and the description is then omitted.
        """
        part = F.lit(part).cast("string")
        title = F.lit(f"{self.producer.name} {self.title}")
        with_metadata = bundle_contents.withColumns(
            {
                "bundle_id": bundle_id,
                "report_id": report_id,
                "report_name": F.concat_ws("", title, part),
                "report_text": F.when(part.isNull(), F.lit(self.description)),
                "content": F.array_prepend(
                    "content",
                    F.from_json(F.lit(self.producer.identity_json), OBJECT_TYPE),
                ),
            }
        )
        report = self.make_object(
            "report",
            id="report_id",
            name="report_name",
            description="report_text",
            labels=f"array({', '.join([repr('threat-report'), *labels])})",
            published=self._now(),
            object_refs=refs,
        )
        return with_metadata.select(
            F.expr("'bundle' AS type"),
            F.expr("bundle_id AS id"),
            F.array_append("content", report).alias("objects"),
        )

    def indicator(self) -> Column:
        """Build the STIX indicator object for a row of :func:`indicators`."""
        return self.make_object(
            "indicator",
            "name",
            "pattern",
            "valid_from",
            "confidence",
            id="indicator_id",
            pattern_type="'stix'",
            labels="array('malicious-activity')",
        )

    def actor(self) -> Column:
        """Build the STIX threat actor object from a row's ``actor_id`` and ``actor_name``."""
        return self.make_object(
            "threat-actor", id="actor_id", name="actor_name", **_ACTOR_TRAITS
        )

    def _channel_objects(self) -> Column:
        return F.array(
            self.actor(),
            self.make_object(
                "campaign",
                "first_seen",
                "last_seen",
                "objective",
                id="campaign_id",
                name="campaign_name",
            ),
            self.make_object(
                "relationship",
                "relationship_type",
                "source_ref",
                "target_ref",
                id="relationship_id",
            ),
        )

    def make_object(self, object_type: str, *columns: str, **sql_exprs: str) -> Column:
        """Build a struct of all :data:`PROPERTY_TYPES` fields from columns and SQL expressions."""
        values = {
            "type": f"'{object_type}'",
            "spec_version": "'2.1'",
            "created": f"least(TIMESTAMP '{_CREATED}', {self._now()})",
            "modified": self._now(),
            "created_by_ref": f"'{self.producer.identity_id}'",
            **{name: name for name in columns},
            **sql_exprs,
        }
        fields = (
            f"CAST({values.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in PROPERTY_TYPES.items()
        )
        return F.expr(f"struct({', '.join(fields)})")

    def _now(self) -> str:
        return f"TIMESTAMP '{as_utc(self.published).isoformat()}'"


def audit_channel_bundles(bundles: DataFrame) -> DataFrame:
    """Summarize each channel bundle's contents and count its dangling references."""
    unpacked = bundles.selectExpr(
        "objects",
        "get(filter(objects, it -> it.type = 'threat-actor'), 0) AS actor",
        "get(filter(objects, it -> it.type = 'report'), 0) AS report",
        """array_compact(concat(objects.created_by_ref, objects.source_ref, objects.target_ref,
                                flatten(array_compact(objects.object_refs)))) AS refs""",
    )
    return unpacked.selectExpr(
        "actor.name AS actor_name",
        "try_cast(substring_index(get(report.labels, 1), '-', -1) AS INT) AS bundle_no",
        "bigint(size(objects) - size(array_remove(objects.type, 'indicator'))) AS indicators",
        "bigint(size(objects)) AS objects",
        "bigint(size(report.object_refs)) AS report_refs",
        "bigint(size(array_except(refs, objects.id))) AS dangling_refs",
        "array_min(objects.valid_from) AS first_valid_from",
        "array_max(objects.valid_from) AS last_valid_from",
    )
