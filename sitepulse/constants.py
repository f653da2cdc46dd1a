"""Fixed values of the log formats and of the warehouse layout."""

# City recorded for a login whose IP address lies in no known range ("unknown").
UNKNOWN_CITY = "未知"

# Editor method name that marks a page deletion; compared exactly.
DELETE_PAGE_METHOD = "/page/deletePage"

# Log kinds as named in the raw file names <host>.<kind>.<yyyy-MM-dd>.log.
LOGIN_KIND = "login"
ACTION_KIND = "newAction"
TIMEOUT_KIND = "overtime"
LOG_KINDS = (LOGIN_KIND, ACTION_KIND, TIMEOUT_KIND)

# Number of pipe-separated fields of an accepted line of each kind.
FIELD_COUNTS = {LOGIN_KIND: 13, ACTION_KIND: 11, TIMEOUT_KIND: 10}

# A versioned user-agent token: ASCII letters, '/', digits, then one or more
# groups of '.' and digits. The browser is the third such token of the agent.
AGENT_TOKEN_PATTERN = r"[A-Za-z]+/[0-9]+(?:[.][0-9]+)+"

# Length of an epoch-millisecond timestamp token.
TIMESTAMP_LENGTH = 13

# Load times at or above this many milliseconds get the slow mark 2.
SLOW_LOAD_MS = 10000

# Display formats of times in reports (no year, as the reports show them).
DISPLAY_MINUTE_FORMAT = "MM-dd-HH:mm"
DISPLAY_SECOND_FORMAT = "MM-dd-HH:mm:ss"

# Keys of the monthly resource-count documents, with the report column names.
RESOURCE_KEYS = ("unitCount", "contentGroupCount", "contentCount", "appGroupCount", "sitetmplCount")
