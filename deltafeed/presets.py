"""Fixed values of the case-report feeds: column lists, flags, cursors and caps.

These values define the receiver's formats, so they must stay exactly as written.
"""

from __future__ import annotations

from datetime import datetime

# Name the sending site publishes under.
SOURCE_NAME = "central"

# First-run cursors of the two feeds.
DATA_CURSOR = datetime(2021, 1, 1)
META_CURSOR = datetime(2000, 1, 1)
DEFAULT_CURSORS = {"data": DATA_CURSOR, "meta": META_CURSOR}
FEEDS = ("data", "meta")

# Where the receiver takes each feed.
ENDPOINTS = {"data": "external/sync/data", "meta": "external/sync/meta"}

# Row caps per extract: incident feed rows, county and sub-county rows, rows per lookup table.
INCIDENT_CAP = 5000
GEOGRAPHY_CAP = 5000
LOOKUP_CAP = 50000

# Exported columns of gbv_incident_reports, in feed order.
REPORT_COLUMNS = [
    "id",
    "client_referred",
    "survivor_access_justice",
    "survivor_status_id",
    "crisis_related_survivor_status_id",
    "health_state_id",
    "gbv_related_case",
    "type_of_non_gbv_related",
    "non_intervention",
    "incident_date",
    "category_id",
    "sub_category_id",
    "gbv_crisis_id",
    "place_of_incident_id",
    "details_of_incident_id",
    "has_vulnerability",
    "survivor_emotional_state_start_id",
    "survivor_emotional_state_end_id",
    "client_safe",
    "explained_possible_consequence",
    "client_consent_share_data",
    "tlc_id",
    "status",
    "created_at",
    "updated_at",
]

# The seven yes/no flags the data feed publishes as booleans.
FLAG_COLUMNS = [
    "client_referred",
    "survivor_access_justice",
    "gbv_related_case",
    "has_vulnerability",
    "client_safe",
    "explained_possible_consequence",
    "client_consent_share_data",
]

# Survivor attributes exported with each report.
SURVIVOR_COLUMNS = ["age_estimate", "gender", "county_id", "sub_county_id", "ward_id"]

NATURE_ID = "nature_of_violence_id"
STATUS_ID = "survivor_status_id"

# The 33 data-feed columns.
FEED_COLUMNS = REPORT_COLUMNS + SURVIVOR_COLUMNS + [NATURE_ID, "nature_of_violences", "survivor_statuses"]

# Exported sub-county columns; the source column subcounty is published as name.
SUBCOUNTY_COLUMNS = ["id", "name", "county_id", "latitude", "longitude", "created_at", "updated_at"]
COUNTY_COLUMNS = ["id", "name", "latitude", "longitude", "created_at", "updated_at"]

# Columns that most lookup tables export.
LOOKUP_BASE_COLUMNS = ["id", "name", "created_at", "updated_at"]

# Exported columns of the lookup tables that differ.
SPECIAL_LOOKUP_COLUMNS = {
    "age_brackets": ["id", "created_at", "updated_at", "min", "max"],
    "case_sub_categories": ["id", "created_at", "updated_at", "sub_category_name", "case_category_id"],
    "gbvrc_contacts": [
        "id", "created_at", "updated_at", "gbv_name", "phone_number_1", "phone_number_2", "email_address",
    ],
    "health_centers_contacts": [
        "id", "created_at", "updated_at", "center_name", "county_id", "phone_number_1", "phone_number_2", "email_address",
    ],
}

# All lookup tables of the metadata feed, in publishing order.
LOOKUP_TABLES = [
    "actions_to_safeguard_clients",
    "age_brackets",
    "crisis_related_survivor_statuses",
    "displacement_statuses",
    "domestic_relations",
    "case_categories",
    "case_sub_categories",
    "gbvrc_contacts",
    "gbv_crises",
    "gbv_crisis_abductions",
    "gbv_locations",
    "gb_crises",
    "health_centers_contacts",
    "health_states",
    "impacts_of_violences",
    "incident_details_statuses",
    "medical_facilities",
    "medical_service_referrals",
    "perpetrator_statuses",
    "perptrator_occupations",
    "places_of_incidents",
    "political_events",
    "psychosocial_facilities",
    "psychosocial_referrals",
    "referrals",
    "referral_types",
    "roles_of_gbv_perpetrators",
    "safe_house_referrals",
    "security_service_referrals",
    "survivors_of_gbv_crises",
    "survivor_emotional_states_ends",
    "survivor_emotional_states_starts",
    "survivor_statuses",
    "vulnerabilities",
]

# Lookup tables that export only the base columns; they are landed together in lookup_entries.
PLAIN_LOOKUPS = [name for name in LOOKUP_TABLES if name not in SPECIAL_LOOKUP_COLUMNS]

# Lookup tables with their own columns, each landed as its own table.
SPECIAL_LOOKUPS = list(SPECIAL_LOOKUP_COLUMNS)

# Report and survivor columns that refer to lookup rows: (table, column, target table).
LOOKUP_REFERENCES = [
    ("gbv_incident_reports", "survivor_status_id", "survivor_statuses"),
    ("gbv_incident_reports", "crisis_related_survivor_status_id", "crisis_related_survivor_statuses"),
    ("gbv_incident_reports", "health_state_id", "health_states"),
    ("gbv_incident_reports", "category_id", "case_categories"),
    ("gbv_incident_reports", "sub_category_id", "case_sub_categories"),
    ("gbv_incident_reports", "gbv_crisis_id", "gbv_crises"),
    ("gbv_incident_reports", "place_of_incident_id", "places_of_incidents"),
    ("gbv_incident_reports", "details_of_incident_id", "incident_details_statuses"),
    ("gbv_incident_reports", "survivor_emotional_state_start_id", "survivor_emotional_states_starts"),
    ("gbv_incident_reports", "survivor_emotional_state_end_id", "survivor_emotional_states_ends"),
    ("gbv_survivors_datas", "county_id", "counties"),
    ("gbv_survivors_datas", "sub_county_id", "sub_counties"),
]
