"""Schemas of the raw inputs, for reading text files without inference."""

from __future__ import annotations

from pyspark.sql import types as T

# The 75 columns of a listing export, in export order, with their types.
LISTING_DDL = (
    "id bigint, listing_url string, scrape_id bigint, last_scraped date, source string, name string, "
    "description string, neighborhood_overview string, picture_url string, host_id bigint, host_url string, "
    "host_name string, host_since date, host_location string, host_about string, host_response_time string, "
    "host_response_rate string, host_acceptance_rate string, host_is_superhost string, "
    "host_thumbnail_url string, host_picture_url string, host_neighbourhood string, "
    "host_listings_count string, host_total_listings_count string, host_verifications string, "
    "host_has_profile_pic string, host_identity_verified string, neighbourhood string, "
    "neighbourhood_cleansed string, neighbourhood_group_cleansed string, latitude double, longitude double, "
    "property_type string, room_type string, accommodates int, bathrooms double, bathrooms_text string, "
    "bedrooms int, beds int, amenities string, price string, minimum_nights int, maximum_nights int, "
    "minimum_minimum_nights int, maximum_minimum_nights int, minimum_maximum_nights int, "
    "maximum_maximum_nights int, minimum_nights_avg_ntm double, maximum_nights_avg_ntm double, "
    "calendar_updated date, has_availability string, availability_30 int, availability_60 int, "
    "availability_90 int, availability_365 int, calendar_last_scraped date, number_of_reviews int, "
    "number_of_reviews_ltm int, number_of_reviews_l30d int, first_review date, last_review date, "
    "review_scores_rating double, review_scores_accuracy double, review_scores_cleanliness double, "
    "review_scores_checkin double, review_scores_communication double, review_scores_location double, "
    "review_scores_value double, license string, instant_bookable string, calculated_host_listings_count int, "
    "calculated_host_listings_count_entire_homes int, calculated_host_listings_count_private_rooms int, "
    "calculated_host_listings_count_shared_rooms int, reviews_per_month double"
)

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
}


def _schema(ddl: str) -> T.StructType:
    fields = []
    for item in ddl.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[kind], True))
    return T.StructType(fields)


LISTING_SCHEMA: T.StructType = _schema(LISTING_DDL)

# One survey export row: area, five measures each followed by its
# reliability letter, and an always-empty last cell.
SURVEY_CELLS = (
    "area",
    "bachelor",
    "bachelor_rel",
    "one_bedroom",
    "one_bedroom_rel",
    "two_bedroom",
    "two_bedroom_rel",
    "three_bedroom_plus",
    "three_bedroom_plus_rel",
    "total",
    "total_rel",
    "blank",
)
SURVEY_MEASURES = ("bachelor", "one_bedroom", "two_bedroom", "three_bedroom_plus", "total")
SURVEY_CELLS_SCHEMA: T.StructType = T.StructType([T.StructField(c, T.StringType()) for c in SURVEY_CELLS])

# A report line: eleven positional text cells.
REPORT_CELLS = tuple(f"c{i}" for i in range(11))
REPORT_CELLS_SCHEMA: T.StructType = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_CELLS])
