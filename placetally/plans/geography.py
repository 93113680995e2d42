"""Geography: the region/division/state sheet, the all-geographies sheet and
the population file, turned into staged dimension rows and lookups.

Sheets arrive as row-numbered cell text (``row_no, a, b, ...``), as
``sources.workbooks`` reads them or as tables already in that form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.functions import sql_text as _S
from placetally.functions.strings import clean_county_name, compose_fips, strip_label, zero_pad
from placetally.operators.aggregates import build_lookup_table
from placetally.operators.joins import anti_join_known_keys, flatten_hierarchy, null_safe_on, strict_lookup
from placetally.operators.projection import exclude_territories, filter_summary_level

# Sheet layout: the state sheet has five preamble rows and a header on row 6;
# the all-geographies sheet has four preamble rows and a header on row 5.
STATE_SHEET_FIRST_ROW = 7
COUNTY_SHEET_FIRST_ROW = 6
COUNTY_LEVEL = 50
TERRITORIES = ("72",)

STATE_GEOGRAPHY_COLUMNS = [
    "region", "regionname", "division", "divisionname", "statefips", "statename", "statecode",
]


def state_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Data rows of the state sheet with their kind.

    Rows from row 7 whose first two cells are integers: ``region`` rows have
    division 0, ``division`` rows a positive division and state code ``00``,
    ``state`` rows a positive division and any other state code.
    """
    rows = sheet.filter(F.col("row_no") >= STATE_SHEET_FIRST_ROW).select(
        "row_no",
        F.col("a").try_cast("long").alias("region"),
        F.col("b").try_cast("long").alias("division"),
        F.col("c").alias("statefips"),
        F.col("d").alias("name"),
    ).filter(F.col("region").isNotNull() & F.col("division").isNotNull())
    is_00 = F.col("statefips").eqNullSafe("00")
    kind = (
        F.when(F.col("division") == 0, "region")
        .when((F.col("division") > 0) & is_00, "division")
        .when(F.col("division") > 0, "state")
    )
    return rows.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def split_hierarchy_levels(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Regions, divisions and states of the sheet, each level from one filter
    over the same rows."""
    regions = rows.filter(F.col("kind") == "region").select(
        "region", strip_label("name", "Region").alias("regionname")
    )
    divisions = rows.filter(F.col("kind") == "division").select(
        "region", "division", strip_label("name", "Division").alias("divisionname")
    )
    states = rows.filter(F.col("kind") == "state").select(
        "row_no", "region", "division", "statefips", F.col("name").alias("statename")
    )
    return regions, divisions, states


def states_with_codes(states: DataFrame, state_codes: DataFrame) -> DataFrame:
    """State rows with the postal code of their exact name.

    A state name without a code fails the job: first by an explicit check
    (one small job, so the failure does not depend on which rows a later plan
    happens to evaluate), then by the lookup itself.
    """
    unmatched = states.join(state_codes.select("statename"), "statename", "left_anti")
    missing = unmatched.select("statename").limit(5).collect()
    if missing:
        names = ", ".join(repr(r["statename"]) for r in missing)
        raise ValueError(f"no statecode for state names: {names}")
    return strict_lookup(states, "statename", state_codes, "statename", "statecode", "statecode")


def build_state_geography(sheet: DataFrame, state_codes: DataFrame) -> DataFrame:
    """One row per state with its region, division and postal code."""
    regions, divisions, states = split_hierarchy_levels(state_sheet_rows(sheet))
    coded = states_with_codes(states, state_codes)
    return flatten_hierarchy(regions, divisions, coded).select(*STATE_GEOGRAPHY_COLUMNS)


def state_lookup(sheet: DataFrame, state_codes: DataFrame) -> DataFrame:
    """State code to postal code, from every state row of the sheet (matched
    to a region and division or not); the last row of a code wins."""
    _, _, states = split_hierarchy_levels(state_sheet_rows(sheet))
    coded = states_with_codes(states, state_codes)
    return build_lookup_table(coded, "statefips", "statecode", "row_no")


def orphan_hierarchy_rows(sheet: DataFrame) -> DataFrame:
    """Region, division and state rows that hierarchy matching drops."""
    rows = state_sheet_rows(sheet)
    regions, divisions, states = split_hierarchy_levels(rows)
    matched = flatten_hierarchy(regions, divisions, states).select("region", "division", "statefips")
    out = []
    for kind, keys in (
        ("region", ["region"]),
        ("division", ["region", "division"]),
        ("state", ["region", "division", "statefips"]),
    ):
        level = rows.filter(F.col("kind") == kind)
        present = matched.select(*keys).distinct()
        out.append(level.join(present, null_safe_on(level, present, keys), "left_anti"))
    orphans = out[0].unionByName(out[1]).unionByName(out[2])
    return orphans.select("row_no", "kind", "region", "division", "name")


def dimension_key_conflicts(state_geography: DataFrame) -> DataFrame:
    """Dimension keys of the state geography with two or more distinct values:
    a region or division with two names, a state with two codes or names, or
    a state linked to two region/division pairs."""
    g = state_geography
    checks = [
        ("region", F.col("region").cast("string"), F.struct("regionname")),
        ("division", F.col("division").cast("string"), F.struct("divisionname")),
        ("state", F.col("statefips"), F.struct("statecode", "statename")),
        ("bridge", F.col("statefips"), F.struct("region", "division")),
    ]
    parts = [
        g.select(F.lit(dim).alias("dimension"), key.alias("key_value"), value.alias("v"))
        for dim, key, value in checks
    ]
    union = parts[0].select("dimension", "key_value", F.to_json("v").alias("v"))
    for p in parts[1:]:
        union = union.union(p.select("dimension", "key_value", F.to_json("v").alias("v")))
    return (
        union.groupBy("dimension", "key_value")
        .agg(F.count_distinct("v").alias("value_count"))
        .filter(F.col("value_count") >= 2)
    )


def county_sheet_rows(sheet: DataFrame) -> DataFrame:
    """County rows of the all-geographies sheet: padded codes and cleaned
    names, territory excluded, repeats kept, with their sheet row number."""
    rows = filter_summary_level(
        sheet.filter(F.col("row_no") >= COUNTY_SHEET_FIRST_ROW), "a", COUNTY_LEVEL
    )
    statefips = zero_pad("b", 2)
    coded = rows.select(
        "row_no",
        statefips.alias("statefips"),
        compose_fips(statefips, zero_pad("c", 3)).alias("countyfips"),
        clean_county_name("g").alias("countyname"),
    )
    return exclude_territories(coded, "statefips", TERRITORIES)


def build_county_geography(sheet: DataFrame) -> DataFrame:
    """One row per county sheet row outside the territory:
    ``statefips, countyfips, countyname``."""
    return county_sheet_rows(sheet).select("statefips", "countyfips", "countyname")


def county_lookup(sheet: DataFrame) -> DataFrame:
    """County code to cleaned name; the last sheet row of a code wins."""
    return build_lookup_table(county_sheet_rows(sheet), "countyfips", "countyname", "row_no")


def build_population(estimates: DataFrame) -> DataFrame:
    """Each county's 2010 census count and 2019 estimate.

    Headers match without regard to case; rows are those whose summary level
    is exactly ``'050'``; codes are kept as given (no padding, no territory
    filter); other columns are ignored.
    """
    by_lower = {c.lower(): c for c in estimates.columns}

    def col(name: str):
        return F.col(f"`{by_lower[name]}`")

    return estimates.filter(col("sumlev") == "050").select(
        col("state").alias("statefips"),
        compose_fips(col("state"), col("county")).alias("countyfips"),
        col("census2010pop").cast("long").alias("pop2010"),
        col("popestimate2019").cast("long").alias("pop2019"),
    )


def unknown_population_counties(population: DataFrame, county_geography: DataFrame) -> DataFrame:
    """Population rows of counties the geography does not list."""
    return anti_join_known_keys(population, county_geography, ["statefips", "countyfips"])


# DuckDB SQL stating what the geography jobs return, over the input tables.

STATE_ROWS_CTE = """state_rows AS (
  SELECT row_no, TRY_CAST(a AS BIGINT) AS region, TRY_CAST(b AS BIGINT) AS division, c AS statefips, d AS name,
         CASE WHEN TRY_CAST(b AS BIGINT) = 0 THEN 'region'
              WHEN TRY_CAST(b AS BIGINT) > 0 AND c IS NOT DISTINCT FROM '00' THEN 'division'
              WHEN TRY_CAST(b AS BIGINT) > 0 THEN 'state' END AS kind
  FROM state_sheet
  WHERE row_no >= 7 AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) IS NOT NULL)"""

SHEET_LEVELS_CTE = f"""sheet_regions AS (
  SELECT region, {_S.title(_S.strip(_S.before('name', 'Region')))} AS regionname FROM state_rows WHERE kind = 'region'),
sheet_divisions AS (
  SELECT region, division, {_S.title(_S.strip(_S.before('name', 'Division')))} AS divisionname
  FROM state_rows WHERE kind = 'division'),
sheet_states AS (
  SELECT s.row_no, s.region, s.division, s.statefips, s.name AS statename, k.statecode
  FROM state_rows s LEFT JOIN state_codes k ON k.statename = s.name WHERE s.kind = 'state')"""

STATE_GEOGRAPHY_CTE = """state_geography AS (
  SELECT region, regionname, division, divisionname, statefips, statename, statecode
  FROM sheet_regions JOIN sheet_divisions USING (region) JOIN sheet_states USING (region, division))"""

COUNTY_GEOGRAPHY_CTE = f"""county_rows AS (
  SELECT row_no, {_S.pad('b', 2)} AS statefips, {_S.pad('b', 2)} || {_S.pad('c', 3)} AS countyfips,
         {_S.county_name('g')} AS countyname
  FROM county_sheet
  WHERE row_no >= 6 AND TRY_CAST(a AS BIGINT) = 50 AND {_S.pad('b', 2)} IS DISTINCT FROM '72'),
county_geography AS (SELECT statefips, countyfips, countyname FROM county_rows)"""

POPULATION_CTE = """population AS (
  SELECT STATE AS statefips, STATE || COUNTY AS countyfips, CAST(CENSUS2010POP AS BIGINT) AS pop2010,
         CAST(POPESTIMATE2019 AS BIGINT) AS pop2019
  FROM population_estimates WHERE SUMLEV = '050')"""

_GEO = f"WITH {STATE_ROWS_CTE},\n{SHEET_LEVELS_CTE},\n{STATE_GEOGRAPHY_CTE}\n"

STATE_GEOGRAPHY_SQL = _GEO + "SELECT * FROM state_geography"

STATE_LOOKUP_SQL = _GEO + (
    "SELECT statefips, arg_max(statecode, row_no) AS statecode FROM sheet_states GROUP BY statefips"
)

COUNTY_GEOGRAPHY_SQL = f"WITH {COUNTY_GEOGRAPHY_CTE}\nSELECT * FROM county_geography"

COUNTY_LOOKUP_SQL = f"WITH {COUNTY_GEOGRAPHY_CTE}\n" + (
    "SELECT countyfips, arg_max(countyname, row_no) AS countyname FROM county_rows GROUP BY countyfips"
)

POPULATION_SQL = f"WITH {POPULATION_CTE}\nSELECT * FROM population"

UNKNOWN_POPULATION_COUNTIES_SQL = f"WITH {POPULATION_CTE},\n{COUNTY_GEOGRAPHY_CTE}\n" + """SELECT p.* FROM population p
WHERE NOT EXISTS (SELECT 1 FROM county_geography g
                  WHERE g.statefips IS NOT DISTINCT FROM p.statefips AND g.countyfips IS NOT DISTINCT FROM p.countyfips)"""

ORPHAN_HIERARCHY_ROWS_SQL = f"WITH {STATE_ROWS_CTE},\n{SHEET_LEVELS_CTE},\n" + """matched AS (
  SELECT region, division, statefips FROM sheet_regions JOIN sheet_divisions USING (region) JOIN sheet_states USING (region, division))
SELECT row_no, kind, region, division, name FROM state_rows r
WHERE (kind = 'region' AND NOT EXISTS (SELECT 1 FROM matched m WHERE m.region = r.region))
   OR (kind = 'division' AND NOT EXISTS (SELECT 1 FROM matched m WHERE m.region = r.region AND m.division = r.division))
   OR (kind = 'state' AND NOT EXISTS (SELECT 1 FROM matched m WHERE m.region = r.region AND m.division = r.division
                                      AND m.statefips IS NOT DISTINCT FROM r.statefips))"""

DIMENSION_KEY_CONFLICTS_SQL = _GEO + """, dims AS (
  SELECT 'region' AS dimension, CAST(region AS VARCHAR) AS key_value, to_json({'regionname': regionname}) AS v FROM state_geography
  UNION ALL SELECT 'division', CAST(division AS VARCHAR), to_json({'divisionname': divisionname}) FROM state_geography
  UNION ALL SELECT 'state', statefips, to_json({'statecode': statecode, 'statename': statename}) FROM state_geography
  UNION ALL SELECT 'bridge', statefips, to_json({'region': region, 'division': division}) FROM state_geography)
SELECT dimension, key_value, count(DISTINCT v) AS value_count FROM dims GROUP BY dimension, key_value HAVING count(DISTINCT v) >= 2"""
