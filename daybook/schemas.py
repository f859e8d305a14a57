"""Keys and explicit schemas for the data passed between jobs.

The payload schema is not declared here; it is inferred at load time.
"""

# A scope is the workspace and user a request covers. A fetch is all pages of a scope and day in
# one run.
SCOPE_KEY = ["workspace_id", "user_id"]
SCOPE_DAY_KEY = [*SCOPE_KEY, "load_day"]
FETCH_KEY = [*SCOPE_DAY_KEY, "run_no"]
RESPONSE_KEY = [*FETCH_KEY, "page"]

# Each fetch yields one snapshot of an entry; rows that share this key are duplicates.
SNAPSHOT_KEY = ["entry_id", "fetched_at"]

SCOPES_SCHEMA = """
    workspace_id string, user_id string, first_load_day date, last_load_day date, page_size int
"""

RESPONSES_SCHEMA = """
    workspace_id string, user_id string, load_day date, run_no int, page int, page_size int,
    status int, body string, received_at timestamp, elapsed_ms int
"""

OBJECT_WRITES_SCHEMA = (
    "put_id bigint, object_key string, written_at timestamp, body string"
)

# A raw object is either a landed response (run_no, page) or a stored file (object_key, put_id).
RAW_OBJECTS_SCHEMA = """
    workspace_id string, user_id string, run_no int, page int, object_key string, put_id bigint,
    fetched_at timestamp, body string, load_day date
"""

ENTRY_FIELDS = """
    entry_id string, workspace_id string, user_id string, project_id string, description string,
    billable boolean, tags array<string>,
    span struct<start_at: string, end_at: string, duration: string>
"""

# Paths of payload fields that are treated as strings when present. None denotes an array element.
TEXT_PATHS = frozenset(
    {
        ("entry_id",),
        ("workspace_id",),
        ("user_id",),
        ("project_id",),
        ("description",),
        ("tags", None),
        ("span", "start_at"),
        ("span", "end_at"),
        ("span", "duration"),
        ("approval", "stage"),
    }
)

LOADED_ENTRIES_SCHEMA = f"{ENTRY_FIELDS}, load_day date, fetched_at timestamp"

TASK_ATTEMPTS_SCHEMA = """
    attempt_id bigint, load_day date, task string, outcome string,
    started_at timestamp, ended_at timestamp
"""
