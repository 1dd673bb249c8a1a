"""Column order for results that combine rows from several of the statistics office's tables."""

INDICATOR_COLUMNS = (
    "obs_id",
    "territory_code",
    "series_id",
    "ref_year",
    "obs_value",
    "amount",
    "is_estimate",
    "obs_status",
    "release_date",
    "loaded_at",
    "remark",
)
# Additional columns from each of the other tables.
FOOTNOTE_COLUMNS = ("footnote", "edited_at")
SERIES_COLUMNS = ("series_code", "series_name", "unit_name", "long_definition")
TERRITORY_COLUMNS = (
    "territory_name",
    "world_area",
    "income_band",
    "census_year",
    "territory_note",
)
SURVEY_COLUMNS = (
    "return_id",
    "submitted_at",
    "household",
    "topic_tags",
    "members",
    "replies",
)
