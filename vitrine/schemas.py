"""Names and schemas of the shop's topics, features and tables."""

DEMOGRAPHIC = "demographic"
HISTORY = "history"
PREDICTION = "prediction"
INPUT_TOPICS = (DEMOGRAPHIC, HISTORY)
# Default broker topic names, which a deployment can override.
TOPIC_NAMES = {
    DEMOGRAPHIC: "topic_demographic",
    HISTORY: "topic_historic",
    PREDICTION: "topic_student_prediction",
}

DEMOGRAPHIC_FEATURES = ("age", "man", "woman")
CATEGORIES = tuple(f"cat{number}" for number in range(1, 49))
FEATURES = DEMOGRAPHIC_FEATURES + CATEGORIES
TARGET = "label"

ARMS = ("control", "treatment")

# Training data directories by split, and the CSV header of the files in each directory.
FEATURE_FOLDERS = {"train": "X_train", "test": "X_test"}
LABEL_FOLDERS = {"train": "y_train", "test": "y_test"}
CSV_HEADERS = {
    **dict.fromkeys(FEATURE_FOLDERS.values(), ("idx", *FEATURES)),
    **dict.fromkeys(LABEL_FOLDERS.values(), ("idx", TARGET)),
}

RAW_MESSAGE_SCHEMA = "seq bigint, arrived_at timestamp_ntz, payload string"
MODEL_INPUTS_TYPE = "array<struct<field_name: string, mean: double, scale: double>>"
MODEL_NODES_TYPE = (
    "array<struct<tree: int, node: int, feature: string, op: string, threshold: double,"
    " yes_node: int, no_node: int, missing_node: int, leaf: double>>"
)

TABLE_SCHEMAS = {
    "demographic_messages": RAW_MESSAGE_SCHEMA,
    "history_messages": RAW_MESSAGE_SCHEMA,
    "prediction_messages": RAW_MESSAGE_SCHEMA,
    "purchases": (
        "purchase_id bigint, uuid bigint, category string, amount decimal(10,2),"
        " purchased_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "session_features": "idx bigint, split string, "
    + ", ".join(f"{name} int" for name in FEATURES),
    "session_labels": "idx bigint, label int",
    "experiments": (
        "experiment_id bigint, token string, significance double, target_power double,"
        " effect_size double, planned_size bigint, starts_at timestamp_ntz, ends_at timestamp_ntz"
    ),
    "enrolments": "uuid bigint, experiment_id bigint, arm string, enrolled_at timestamp_ntz",
    "tree_models": (
        f"model_name string, base_margin double, inputs {MODEL_INPUTS_TYPE}, nodes {MODEL_NODES_TYPE}"
    ),
    "model_files": "model_name string, pmml string",
    "foreign_model_files": "model_name string, pmml string",
    "broker_records": (
        "topic string, partition_no bigint, offset_no bigint, appended_at timestamp_ntz,"
        " payload string"
    ),
}
