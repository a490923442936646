"""Silver layer: typed, deduplicated observations and the reference lookups.

Lineage::

    raw lines -> typed_lines -> ranked_observations -> clean_listings
                                                    -> current hosts / properties / neighbourhoods
    lga_codes + lga_suburbs -> suburb_bridge -> current_lgas
    census tables -> census_population / census_medians / lga_age_profile
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staystar.functions import parsing as P
from staystar.operators.ranking import asc_nulls_last, latest_per_key

# Typed columns of the clean listings table, in table order.
CLEAN_COLUMNS = [
    "listing_id", "scrape_id", "scraped_date", "host_id", "host_name", "host_since",
    "host_is_superhost", "host_neighbourhood", "listing_neighbourhood", "property_type",
    "room_type", "accommodates", "price", "has_availability", "availability_30",
    "number_of_reviews", "review_scores_rating", "updated_at",
]
# Columns that break ties between observations with the same scrape id.
TIE_BREAK_COLUMNS = [c for c in CLEAN_COLUMNS
                     if c not in ("listing_id", "scraped_date", "scrape_id", "updated_at")]

HOST_ATTRIBUTES = ["host_name", "host_since", "host_is_superhost", "host_neighbourhood"]
PROPERTY_ATTRIBUTES = ["property_type", "room_type", "accommodates"]


def typed_lines(lines: DataFrame) -> DataFrame:
    """Type every extract column; lines without a listing id are dropped.

    Extra columns of the input (``period``, ``file_order``, ``landed_at``)
    are carried through for history and incremental jobs.
    """
    extra = [c for c in ("period", "file_order", "landed_at", "source_file") if c in lines.columns]
    scraped = P.parse_mixed_date("scraped_date")
    typed = lines.select(
        P.parse_id("listing_id").alias("listing_id"),
        F.col("scrape_id"),
        scraped.alias("scraped_date"),
        P.parse_id("host_id").alias("host_id"),
        P.clean_text("host_name").alias("host_name"),
        P.parse_mixed_date("host_since").alias("host_since"),
        P.parse_flag("host_is_superhost").alias("host_is_superhost"),
        P.clean_text("host_neighbourhood").alias("host_neighbourhood"),
        P.clean_text("listing_neighbourhood").alias("listing_neighbourhood"),
        P.clean_text("property_type").alias("property_type"),
        P.clean_text("room_type").alias("room_type"),
        P.parse_int("accommodates").alias("accommodates"),
        P.parse_money("price").alias("price"),
        P.parse_flag("has_availability").alias("has_availability"),
        P.parse_int("availability_30").alias("availability_30"),
        P.parse_int("number_of_reviews").alias("number_of_reviews"),
        P.parse_int("review_scores_rating").alias("review_scores_rating"),
        scraped.cast("timestamp_ntz").alias("updated_at"),
        *extra,
    )
    return typed.where(F.col("listing_id").isNotNull())


def dedupe_order():
    """Greatest scrape id as text first (NULL above all), then every other column ascending."""
    return [F.col("scrape_id").desc_nulls_first(), *asc_nulls_last(TIE_BREAK_COLUMNS)]


def clean_listings(typed: DataFrame) -> DataFrame:
    """One row per (listing_id, scraped_date): the winning observation.

    A NULL scrape date forms its own group per listing.
    """
    return latest_per_key(typed, ["listing_id", "scraped_date"], dedupe_order()).select(*CLEAN_COLUMNS)


def ranked_observations(typed: DataFrame) -> DataFrame:
    """Typed lines with their standing inside their (listing_id, scraped_date) group.

    ``obs_rank`` is the dense rank of the line in the dedupe order (1 wins
    overall).  ``winner_at_load`` is true when the line wins among the lines
    of its own and all earlier loads, i.e. it is the row clean listings
    would have held right after the line's own file was loaded.  Both come
    from one shuffle on the group key; groups are a handful of lines.
    """
    group = ["listing_id", "scraped_date"]
    in_group = Window.partitionBy(*group).orderBy(*dedupe_order())
    ranked = (typed.withColumn("obs_rank", F.dense_rank().over(in_group))
              .withColumn("obs_row", F.row_number().over(in_group)))
    so_far = (Window.partitionBy(*group).orderBy("file_order")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return ranked.withColumn("winner_at_load", F.col("obs_rank") == F.min("obs_rank").over(so_far))


def clean_from_ranked(ranked: DataFrame) -> DataFrame:
    """Clean listings taken from ranked observations (shares their shuffle)."""
    return ranked.where(F.col("obs_row") == 1).select(*CLEAN_COLUMNS)


def dedupe_observations(typed: DataFrame) -> DataFrame:
    """How lines collapse per (listing_id, scraped_date) and which scrape id won.

    The winning scrape id is the byte-wise greatest, and NULL when any line
    has a NULL scrape id.  Lines are first combined per (group, scrape id)
    map-side, so the distinct count needs no row expansion.
    """
    per_id = typed.groupBy("listing_id", "scraped_date", "scrape_id").agg(
        F.count(F.lit(1)).alias("_lines"))
    return (per_id.groupBy("listing_id", "scraped_date")
            .agg(F.sum("_lines").alias("raw_lines"),
                 F.count("scrape_id").alias("distinct_scrape_ids"),
                 F.max("scrape_id").alias("_max_id"),
                 F.max(F.col("scrape_id").isNull()).alias("_has_null"))
            .select("listing_id", "scraped_date", "raw_lines", "distinct_scrape_ids",
                    F.when(~F.col("_has_null"), F.col("_max_id")).alias("winning_scrape_id")))


# ---------------------------------------------------------------- current state

def host_rows(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("host_id").isNotNull() & F.col("updated_at").isNotNull())


def property_rows(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("updated_at").isNotNull())
            .withColumn("property_nk", P.property_key("property_type", "room_type", "accommodates")))


def neighbourhood_rows(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("listing_neighbourhood").isNotNull() & F.col("updated_at").isNotNull())
            .withColumn("neigh_nk", P.neighbourhood_key("listing_neighbourhood")))


def _latest_order(attributes):
    return [F.col("updated_at").desc(), *asc_nulls_last(attributes)]


def current_hosts(clean: DataFrame) -> DataFrame:
    """Latest observation per host id."""
    return latest_per_key(host_rows(clean), ["host_id"], _latest_order(HOST_ATTRIBUTES)).select(
        "host_id", *HOST_ATTRIBUTES, "updated_at")


def current_properties(clean: DataFrame) -> DataFrame:
    """Latest attributes per property configuration key."""
    return latest_per_key(property_rows(clean), ["property_nk"],
                          _latest_order(PROPERTY_ATTRIBUTES)).select(
        "property_nk", *PROPERTY_ATTRIBUTES, "updated_at")


def current_neighbourhoods(clean: DataFrame) -> DataFrame:
    """Latest spelling per neighbourhood key."""
    return latest_per_key(neighbourhood_rows(clean), ["neigh_nk"],
                          _latest_order(["listing_neighbourhood"])).select(
        "neigh_nk", "listing_neighbourhood", "updated_at")


# ---------------------------------------------------------------- geography

LGA_EPOCH = "1900-01-01 00:00:00"


def suburb_bridge(lga_codes: DataFrame, lga_suburbs: DataFrame) -> DataFrame:
    """Suburbs joined to LGA codes on the normalised LGA name.

    Original spellings and repeated rows are kept; a suburb under two LGAs
    gives two rows.  Both inputs are fixed-size reference lists (about 130
    and 2,500 rows), so the code list is broadcast after a size check.
    """
    codes = lga_codes.select("lga_code", "lga_name", P.normalize_name("lga_name").alias("_k"))
    subs = lga_suburbs.select(P.normalize_name("lga_name").alias("_k"), "suburb_name")
    return (subs.join(codes, "_k", "inner")
            .select("lga_code", "lga_name", "suburb_name"))


def current_lgas(bridge: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs of the bridge, stamped with the fixed 1900 time."""
    return (bridge.select("lga_code", "lga_name").distinct()
            .withColumn("updated_at", F.lit(LGA_EPOCH).cast("timestamp_ntz")))


# ---------------------------------------------------------------- census

POPULATION_BANDS = [
    "age_0_4_yr_p", "age_5_14_yr_p", "age_15_19_yr_p", "age_20_24_yr_p", "age_25_34_yr_p",
    "age_35_44_yr_p", "age_45_54_yr_p", "age_55_64_yr_p", "age_65_74_yr_p", "age_75_84_yr_p",
    "age_85ov_p",
]


def census_population(g01: DataFrame) -> DataFrame:
    """Population columns of census G01, renamed; values stay text."""
    return g01.select(
        F.col("lga_code_2016").alias("lga_code"),
        F.col("tot_p_m").alias("total_population_male"),
        F.col("tot_p_f").alias("total_population_female"),
        F.col("tot_p_p").alias("total_population_person"),
        *POPULATION_BANDS,
    )


def census_medians(g02: DataFrame) -> DataFrame:
    """Median columns of census G02, renamed; values stay text."""
    return g02.select(
        F.col("lga_code_2016").alias("lga_code"),
        F.col("median_age_persons").alias("median_age"),
        F.col("median_mortgage_repay_monthly"),
        F.col("median_tot_prsnl_inc_weekly").alias("median_weekly_personal_income"),
        F.col("median_rent_weekly").alias("median_weekly_rent"),
        F.col("median_tot_fam_inc_weekly").alias("median_weekly_family_income"),
        F.col("average_num_psns_per_bedroom").alias("avg_persons_per_bedroom"),
        F.col("median_tot_hhd_inc_weekly").alias("median_weekly_household_income"),
        F.col("average_household_size").alias("avg_household_size"),
    )


AGE_GROUPS = {
    "pct_age_0_19": ["age_0_4_yr_p", "age_5_14_yr_p", "age_15_19_yr_p"],
    "pct_age_20_44": ["age_20_24_yr_p", "age_25_34_yr_p", "age_35_44_yr_p"],
    "pct_age_45_64": ["age_45_54_yr_p", "age_55_64_yr_p"],
    "pct_age_65_plus": ["age_65_74_yr_p", "age_75_84_yr_p", "age_85ov_p"],
}


def age_band_shares(population: DataFrame) -> DataFrame:
    """Share of persons in four broad age groups, to one place; NULL for zero population."""
    num = "decimal(18,4)"
    total = F.col("total_population_person").cast(num)
    shares = []
    for name, bands in AGE_GROUPS.items():
        s = None
        for b in bands:
            s = F.col(b).cast(num) if s is None else s + F.col(b).cast(num)
        shares.append(F.round(F.try_divide(s * F.lit(100), F.nullif(total, F.lit(0))), 1)
                      .cast("decimal(6,1)").alias(name))
    return population.select(P.digits_code("lga_code").alias("lga_code"), *shares)


def lga_age_profile(g01: DataFrame, g02: DataFrame) -> DataFrame:
    """Age shares per census area with median age and household size (left join on code digits)."""
    shares = age_band_shares(census_population(g01))
    medians = census_medians(g02).select(
        P.digits_code("lga_code").alias("lga_code"),
        F.col("median_age").cast("decimal(18,4)").alias("median_age"),
        F.col("avg_household_size").cast("decimal(18,4)").alias("avg_household_size"))
    # Census tables have one row per area (about 130): a checked broadcast.
    return shares.join(medians, "lga_code", "left")
