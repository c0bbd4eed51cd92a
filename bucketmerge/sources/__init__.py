"""Readers for the stored tables and feeds, each with its declared schema."""

from bucketmerge.sources.tables import (
    LOAD_LOG_SCHEMA,
    NAME_WORDS_SCHEMA,
    NATIONALITY_SCHEMA,
    PROFILE_COLUMNS,
    PROFILE_SCHEMA,
    SETTINGS_SCHEMA,
    UPDATE_SCHEMA,
    file_schema,
    read_load_batches,
    read_name_words,
    read_nationalities,
    read_profile_updates,
    read_table_settings,
    read_user_profiles,
    table_path,
)
