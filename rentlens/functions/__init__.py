"""Column expressions for parsing the raw text cells of the housing inputs."""

from rentlens.functions.parsing import (
    base_name,
    currency_to_int,
    file_folder,
    grouped_number_to_double,
    lenient_double,
    month_from_file_name,
    parent_folder,
    percent_to_ratio,
    split_aliases,
    survey_year,
)

__all__ = [
    "base_name",
    "currency_to_int",
    "file_folder",
    "grouped_number_to_double",
    "lenient_double",
    "month_from_file_name",
    "parent_folder",
    "percent_to_ratio",
    "split_aliases",
    "survey_year",
]
