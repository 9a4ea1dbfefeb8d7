"""Unsupervised record linkage of addresses across sources.

Candidate pairs are compared on street, house number and distance, and modelled as a mixture of four
latent classes: the same house, a numbered or an unnumbered neighbour on the same street, and the
same number on another street. Class parameters are estimated by expectation-maximisation over the
counts of each comparison pattern (Fellegi and Sunter 1969; Winkler 1993).
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import crs, double, named, text
from domigrid.operators.proximity import BlockedSiteIndex
from domigrid.operators.relational import top_n_per_key
from domigrid.plans.ingest.csv_addresses import (
    csv_addresses,
    explode_coordinate_interpretations,
)
from domigrid.plans.matching.houses import SOURCE_KEY, SOURCES, union_address_sources
from domigrid.runtime import write_scratch
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

SEARCH_METRES = 250.0
MIN_PROBABILITY = 0.5
EM_STEPS = 100

# Street type prefixes to strip from names. Any first word ending in a full stop is also stripped.
STREET_TYPES = "ANDADOR AVENIDA CALLE CALLEJON CALZADA CAMINO CERRADA PRIVADA".split()
DISTANCE_THRESHOLDS = (3, 6, 12, 25, 60)

# Comparison levels and their SQL conditions. A pair is assigned the first level that matches.
COMPARISONS = {
    "street": {
        "same": "name = other.name",
        "alike": "head = other.head OR tail = other.tail",
        "other": "name <> other.name",
        "missing": "true",
    },
    "number": {
        "same": "value = other.value",
        "other": "value <> other.value",
        "missing": "true",
    },
    "position": {metres: f"distance <= {metres}" for metres in DISTANCE_THRESHOLDS}
    | {"far": "true"},
}
SAME_HOUSE, NUMBERED_NEIGHBOUR, UNNUMBERED_NEIGHBOUR, OTHER_STREET = KINDS = range(4)

# A link requires a matching street or number, and these rules cover every such case. Each lists
# the fields that must match and an optional field that must be null in the higher-priority record.
BLOCKING_RULES = (
    (("name", "value"), None),
    (("head", "value"), None),
    (("tail", "value"), None),
    (("value",), "name"),
    (("value",), None),
    (("name",), "value"),
    (("name",), None),
)


def prepare_linkage_records(addresses: DataFrame) -> DataFrame:
    """Return each record's coordinates, house number ``value`` and hashed base street ``name``.

    ``head`` and ``tail`` hash the prefix and suffix of the name's last word, so that one of them
    still matches after a single typo.
    """
    normalised = addresses.select(
        "*",
        *named(street=text.normalise_text("via"), number=text.normalise_text("hnum")),
    )
    strip_pattern = rf"\A({'|'.join(STREET_TYPES)}|[A-Z]+\.)( |\z)|,.*"
    stripped = normalised.selectExpr(
        "*", f"regexp_replace(street, r'{strip_pattern}', '') AS bare"
    )
    last_word = "substring_index(bare, ' ', -1)"
    name_exprs = {
        "name": "bare",
        "head": f"left({last_word}, 3)",
        "tail": f"right({last_word}, 3)",
    }
    hashes = {
        field: f"IF(bare <> '', xxhash64({sql}), NULL)"
        for field, sql in name_exprs.items()
    }
    fields = named(**hashes, value=text.parse_house_number("number"))
    return stripped.select(*SOURCE_KEY, *fields, "geom.x", "geom.y")


def _blocks(linked_source: str, are_targets: bool, where: str = "true") -> list[str]:
    """Return one blocking key expression per rule, null where the rule does not apply."""

    def blocking_key_sql(
        rule_id: int, match_fields: tuple[str, ...], null_field: str | None
    ) -> str:
        fields = [f"other.{field}" if are_targets else field for field in match_fields]
        conditions = [where, *(f"{field} IS NOT NULL" for field in fields)]
        conditions += (
            [f"other.{null_field} IS NULL"] if null_field and are_targets else []
        )
        key = f"xxhash64({linked_source}, {rule_id}, {', '.join(fields)})"
        return f"IF({' AND '.join(conditions)}, {key}, NULL)"

    return [
        blocking_key_sql(rule_id, *rule) for rule_id, rule in enumerate(BLOCKING_RULES)
    ]


def _comparison_level_sql(tests: dict) -> str:
    cases = " ".join(
        f"WHEN {test} THEN {level}" for level, test in enumerate(tests.values())
    )
    return f"CASE {cases} END"


def build_candidate_pairs(records: DataFrame, radius: float) -> DataFrame:
    """Pair records with candidates from higher-priority sources and add comparison ``levels``.

    Only the nearest candidate per blocking key is needed, since a more distant record that matches
    on the same fields cannot outrank it.
    """
    sites = records.filter(F.col("source") != SOURCES[-1]).selectExpr(
        "source AS linked_source",
        "source_id AS linked_id",
        "struct(name, head, tail, value) AS other",
        "x",
        "y",
    )
    site_keys = _blocks("linked_source", are_targets=True)
    probe_keys = []
    for rank, target_source in enumerate(SOURCES[:-1]):
        is_lower_priority = f"source IN ({', '.join(map(repr, SOURCES[rank + 1 :]))})"
        probe_keys += _blocks(
            repr(target_source), are_targets=False, where=is_lower_priority
        )
    linked_cols = ["linked_source", "linked_id"]
    index = BlockedSiteIndex(
        sites, f"array({', '.join(site_keys)})", linked_cols, radius
    )
    probes = records.filter(F.col("source") != SOURCES[0])
    levels = f"array({', '.join(map(_comparison_level_sql, COMPARISONS.values()))}) AS levels"
    return index.nearest_per_block(
        probes, f"array({', '.join(probe_keys)})", SOURCE_KEY, levels
    )


def fit_match_probabilities(levels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the match probability of each comparison pattern by expectation-maximisation."""
    one_hot_levels = [
        column[:, None] == np.arange(len(tests))
        for column, tests in zip(levels.T, COMPARISONS.values())
    ]
    street, number, position = (
        dict(zip(tests, one_hot.T))
        for tests, one_hot in zip(COMPARISONS.values(), one_hot_levels)
    )
    is_close = position[DISTANCE_THRESHOLDS[0]] | position[DISTANCE_THRESHOLDS[1]]
    initial_classes = np.select(
        [street["other"], number["other"], number["missing"] & ~is_close],
        [OTHER_STREET, NUMBERED_NEIGHBOUR, UNNUMBERED_NEIGHBOUR],
        SAME_HOUSE,
    )
    posteriors = np.eye(len(KINDS))[initial_classes]
    for _ in range(EM_STEPS):
        expected_counts = counts[:, None] * posteriors
        posteriors = np.tile(expected_counts.sum(axis=0) + 1, (len(counts), 1))
        for one_hot in one_hot_levels:
            level_counts = one_hot.T @ expected_counts + 1 / one_hot.shape[1]
            posteriors *= one_hot @ (level_counts / level_counts.sum(axis=0))
        posteriors /= posteriors.sum(axis=1, keepdims=True)
    return posteriors[:, SAME_HOUSE]


def link_records(records: DataFrame, radius: float = SEARCH_METRES) -> DataFrame:
    """Return each record's best match above ``MIN_PROBABILITY`` in each higher-priority source."""
    pairs = build_candidate_pairs(records, radius)
    # Safe to collect: there is one row per combination of levels, so fewer than 100.
    pattern_counts = sorted(pairs.groupBy("levels").count().collect())
    table = np.array([[*levels, n] for levels, n in pattern_counts], int).reshape(
        -1, len(COMPARISONS) + 1
    )
    probabilities = fit_match_probabilities(table[:, :-1], table[:, -1])
    cases = (
        f"WHEN levels = array{tuple(levels)} THEN {double(probability)}"
        for (levels, _), probability in zip(pattern_counts, probabilities)
        if probability > MIN_PROBABILITY
    )
    scored = pairs.selectExpr(
        "*", f"CASE {' '.join(cases)} WHEN true THEN 0D END AS probability"
    )
    order = ["probability DESC", "distance", "linked_id"]
    best_links = top_n_per_key(
        scored.filter("probability > 0"), [*SOURCE_KEY, "linked_source"], order
    )
    return best_links.withColumnRenamed("distance", "distance_m").drop("levels")


def learn_address_linkage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Probabilistically link CSV and open addresses to records in higher-priority sources.

    Abbreviated street types, misspellings, missing numbers and position errors only lower a link's
    ``probability``. Corrected variants of swapped or unsigned CSV coordinates are also tried. Each
    CSV and open address gets one row per linked source, or one with null link columns if unmatched.
    """
    inputs = Inputs(spark, data_dir)
    in_national_bounds = f"geom.x BETWEEN 0 AND {double(2 * crs.FALSE_EASTING)}"
    csv_variants = explode_coordinate_interpretations(csv_addresses(inputs)).filter(
        f"doubt = 0 OR {in_national_bounds}"
    )
    records = write_scratch(
        prepare_linkage_records(union_address_sources(inputs, csv_variants))
    )
    linkable = (
        records.filter(F.col("source") != SOURCES[0]).select(*SOURCE_KEY).distinct()
    )
    links = linkable.join(link_records(records), SOURCE_KEY, "left")
    return Warehouse(spark, out_dir).table("address_links").replace(links)
