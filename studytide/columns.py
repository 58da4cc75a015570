"""Column names and allowed values shared by every job."""

STUDENT_WEEK = ("student_id", "week_start")
TIME_ORDER = ("week_start", "student_id")
LABEL = "label_dropout"

# Weekly activity measures per student.
MEASURES = (
    "login_count",
    "total_time_min",
    "videos_watched",
    "quiz_attempts",
    "quiz_pass_rate",
    "avg_score",
    "forum_posts",
    "assignments_on_time",
    "assignments_late",
)
# Engagement measures, used to derive trend features and rank student profiles.
CORE_MEASURES = ("login_count", "total_time_min", "quiz_pass_rate", "avg_score")
TRENDS = tuple(
    f"{measure}_{suffix}" for suffix in ("trend4", "delta") for measure in CORE_MEASURES
)
ATTRIBUTES = (
    "entry_grade",
    "has_job",
    "scholarship",
    "distance_km",
    "age",
    "gender_enc",
)
BEHAVIOUR_FEATURES = MEASURES + TRENDS
MODEL_FEATURES = BEHAVIOUR_FEATURES + ATTRIBUTES

# Allowed values for the platform's categorical columns.
EVENT_TYPES = (
    "login",
    "logout",
    "video_view",
    "quiz_attempt",
    "quiz_pass",
    "quiz_fail",
    "forum_post",
    "forum_reply",
    "assignment_submit",
    "assignment_late",
    "resource_download",
    "live_session_join",
    "live_session_leave",
)
STATUSES = ("enrolled", "graduated", "dropped_out", "suspended")
RISK_LEVELS = ("low", "medium", "high", "critical")
SEVERITIES = ("info", "warning", "critical")

DROPPED_OUT = "dropped_out"
PLATFORM = "platform"
DEFAULT_MODEL_VERSION = "local"
