"""Extract each article's section from its URL and map the section to an editorial group."""

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions.text import extract_url_section
from manchete.operators.relational import broadcast_if_small, skew_join
from manchete.sources.tables import collect_if_small

BASIC = "basic"
EXTENDED = "extended"
UNGROUPED = "Outro"


def _map_column_values(
    df: DataFrame, col_name: str, lookup: Mapping[str, str] | DataFrame, default: Column
) -> DataFrame:
    """Map a column through a small dict or a lookup table with unique keys, falling back to `default`."""
    if isinstance(lookup, DataFrame):
        joined = skew_join(df, lookup.toDF(col_name, "_value"), col_name, "left")
        return joined.withColumn(col_name, F.coalesce("_value", default)).drop("_value")
    map_literal = F.from_json(F.lit(json.dumps(lookup)), "map<string,string>")
    return df.withColumn(
        col_name, F.coalesce(F.try_element_at(map_literal, col_name), default)
    )


@dataclass(frozen=True)
class SectionRules:
    """Lookups from state name to state code and, for each taxonomy, from section to group.

    Small rule sets are stored as mappings and inlined in the query plan. Larger ones remain DataFrames and are joined.
    """

    state_codes: Mapping[str, str] | DataFrame
    groups: Mapping[str, Mapping[str, str]] | DataFrame

    @classmethod
    def from_tables(
        cls, section_aliases: DataFrame, section_groups: DataFrame
    ) -> "SectionRules":
        """Load the newsroom's rule tables. If a section has several rules, use the lowest `match_order`."""
        state_codes = section_aliases.select("slug", "state_code")
        aliases = collect_if_small(state_codes)
        rules = collect_if_small(section_groups)
        state_codes = (
            broadcast_if_small(state_codes) if aliases is None else dict(aliases)
        )
        if rules is None:
            first_match = F.min_by("section_group", "match_order").alias(
                "section_group"
            )
            return cls(
                state_codes,
                broadcast_if_small(
                    section_groups.groupBy("taxonomy", "section").agg(first_match)
                ),
            )
        groups = defaultdict(dict)
        for rule in sorted(rules, key=lambda rule: rule.match_order):
            groups[rule.taxonomy].setdefault(rule.section, rule.section_group)
        return cls(state_codes, dict(groups))

    def with_group(
        self, df: DataFrame, taxonomy: str = BASIC, output_col: str = "section_group"
    ) -> DataFrame:
        """Add the taxonomy's group for each `section`. Null and unmatched sections default to `UNGROUPED`."""
        if isinstance(self.groups, DataFrame):
            rules = self.groups.filter(F.col("taxonomy") == taxonomy).drop("taxonomy")
        else:
            rules = self.groups.get(taxonomy, {})
        return _map_column_values(
            df.withColumn(output_col, F.col("section")),
            output_col,
            rules,
            F.lit(UNGROUPED),
        )

    def categorize(self, articles: DataFrame, taxonomy: str = BASIC) -> DataFrame:
        """Add `section` from the URL (null if absent) and its `section_group`. State names become state codes."""
        with_slugs = articles.withColumn("section", extract_url_section(F.col("url")))
        return self.with_group(
            _map_column_values(
                with_slugs, "section", self.state_codes, F.col("section")
            ),
            taxonomy,
        )


def get_page_sections(categorized: DataFrame) -> DataFrame:
    """Return one non-null `section` per `page`, taking the minimum if the page's rows conflict."""
    with_section = categorized.filter(F.col("section").isNotNull())
    return with_section.groupBy("page").agg(F.min("section").alias("section"))
