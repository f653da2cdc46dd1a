"""Schemas of the 24 warehouse tables and their partition columns.

Tables are stored as Parquet, partitioned by ``day`` (yyyyMMdd) or
``month`` (yyyyMM) as strings; the channel dimension is unpartitioned.
Reading always uses these schemas, so partition values stay strings.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_COMMON = "timestamp string, browser_type string, browser_version string, ip string"
_SITE = "user_name string, site_id string, channel string, site_domain string, site_create_name string"

# Column definitions in stored order, the partition column last.
TABLE_DDL = {
    "ingest_logins": "timestamp string, process_timestamp string, browser_type string, browser_version string, ip string, "
    "city string, " + _SITE + ", login_method string, page_num int, backup_num int, theme string, load_time bigint, day string",
    "ingest_actions": "timestamp string, process_timestamp string, browser_type string, browser_version string, ip string, "
    + _SITE + ", method_name string, method_params string, method_time bigint, day string",
    "ingest_timeouts": "timestamp string, process_timestamp string, browser_type string, browser_version string, ip string, "
    + _SITE + ", page_link string, error_info string, day string",
    "refresh_channels": "id string, channel_name string, channel string, product string, productid string, manager string, apitype string",
    "build_login_facts": _COMMON + ", city string, " + _SITE
    + ", login_method string, page_num int, backup_num int, theme string, load_time bigint, load_time_mark int, day string",
    "build_action_facts": _COMMON + ", " + _SITE + ", method_name string, method_params string, method_time bigint, day string",
    "build_error_facts": _COMMON + ", " + _SITE + ", page_link string, error_info string, day string",
    "build_page_deletions": _COMMON + ", " + _SITE + ", page_name string, method_time bigint, delete_time string, day string",
    "register_new_sites": "user_name string, ip string, city string, channel string, site_domain string, day string",
    "build_site_list": "channel string, site_domain string, site_create_name string, load_time_mark int, load_error_mark int, "
    "browser_type string, browser_version string, page_num int, backup_num int, last_login string, theme string, "
    "start_date string, day string",
    "count_new_sites": "channel string, month string, site_count_day bigint, day string",
    "count_active_sites": "channel string, month string, activity_count_day bigint, day string",
    "compute_fault_rates": "channel string, month string, error_cnt bigint, operate_cnt bigint, fault_rate_day double, day string",
    "report_new_sites_by_city": "channel string, channel_name string, city string, user_dis_count bigint, day string",
    "report_site_errors": "channel string, channel_name string, site_domain string, page_link string, error_info string, "
    "error_time string, day string",
    "report_page_deletions": "channel string, channel_name string, site_domain string, page_name string, delete_time string, day string",
    "report_daily_activity": "channel string, channel_name string, month string, activity_count_day bigint, day string",
    "report_daily_fault_rate": "channel string, channel_name string, month string, error_cnt bigint, operate_cnt bigint, "
    "fault_rate_day double, day string",
    "report_daily_site_total": "channel string, channel_name string, month string, site_count_day bigint, day string",
    "report_site_list": "channel string, channel_name string, site_domain string, site_create_name string, load_time_mark int, "
    "load_error_mark int, browser_type string, browser_version string, page_num int, backup_num int, last_login string, "
    "theme string, start_date string, day string",
    "report_monthly_site_total": "channel string, channel_name string, site_count_mth bigint, month string",
    "report_monthly_activity": "channel string, channel_name string, activity_count_mth bigint, month string",
    "report_monthly_fault_rate": "channel string, channel_name string, fault_rate_mth double, month string",
    "report_resource_shares": "operation_info string, unitcountnum bigint, contentgroupcountnum bigint, contentcountnum bigint, "
    "appgroupcountnum bigint, sitetmplcountnum bigint, unitcountrate double, contentgroupcountrate double, "
    "contentcountrate double, appgroupcountrate double, sitetmplcountrate double, month string",
}

# The daily tables in dependency order: cleaned, derived, then reports.
DAILY_TABLES = [
    "ingest_logins", "ingest_actions", "ingest_timeouts",
    "build_login_facts", "build_action_facts", "build_error_facts", "build_page_deletions",
    "register_new_sites", "build_site_list", "count_new_sites", "count_active_sites", "compute_fault_rates",
    "report_new_sites_by_city", "report_site_errors", "report_page_deletions", "report_daily_activity",
    "report_daily_fault_rate", "report_daily_site_total", "report_site_list",
]
# What cleaning turned away, kept beside the tables with the reason.
REJECTED_LINES_DDL = "kind string, file_name string, line string, reason string, day string"
REJECTED_SNAPSHOTS_DDL = "fetched_at timestamp, payload string, reject_reason string, month string"
MONTHLY_TABLES = ["report_monthly_site_total", "report_monthly_activity", "report_monthly_fault_rate", "report_resource_shares"]
DIMENSION_TABLES = ["refresh_channels"]

# Column order of each report's export to the relational database.
EXPORT_COLUMNS = {
    "report_new_sites_by_city": ["channel", "channel_name", "city", "user_dis_count", "day"],
    "report_site_errors": ["channel", "channel_name", "site_domain", "page_link", "error_info", "error_time", "day"],
    "report_page_deletions": ["channel", "channel_name", "site_domain", "page_name", "delete_time", "day"],
    "report_daily_activity": ["channel", "channel_name", "month", "day", "activity_count_day"],
    "report_daily_fault_rate": ["channel", "channel_name", "month", "day", "error_cnt", "operate_cnt", "fault_rate_day"],
    "report_daily_site_total": ["channel", "channel_name", "month", "day", "site_count_day"],
    "report_site_list": [
        "channel", "channel_name", "site_domain", "site_create_name", "load_time_mark", "load_error_mark", "browser_type",
        "browser_version", "page_num", "backup_num", "last_login", "theme", "start_date", "day",
    ],
    "report_monthly_site_total": ["channel", "channel_name", "month", "site_count_mth"],
    "report_monthly_activity": ["channel", "channel_name", "month", "activity_count_mth"],
    "report_monthly_fault_rate": ["channel", "channel_name", "month", "fault_rate_mth"],
    "report_resource_shares": [
        "operation_info", "unitcountnum", "contentgroupcountnum", "contentcountnum", "appgroupcountnum", "sitetmplcountnum",
        "unitcountrate", "contentgroupcountrate", "contentcountrate", "appgroupcountrate", "sitetmplcountrate", "month",
    ],
}
DAILY_EXPORTS = [
    "report_new_sites_by_city", "report_site_errors", "report_page_deletions", "report_daily_activity",
    "report_daily_fault_rate", "report_daily_site_total", "report_site_list",
]
MONTHLY_EXPORTS = ["report_monthly_site_total", "report_monthly_activity", "report_monthly_fault_rate", "report_resource_shares"]


def schema(table: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[table])


def columns(table: str) -> list[str]:
    return [f.name for f in schema(table).fields]


def partition_column(table: str) -> str | None:
    if table in DAILY_TABLES:
        return "day"
    if table in MONTHLY_TABLES:
        return "month"
    return None
