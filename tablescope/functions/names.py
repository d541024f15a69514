"""Word lists behind the name-based column rules, in the order they are tried."""

# Identifier-like column names: a normalised name equal to, starting with or
# ending with any of these marks an ID column.
ID_NAME_PATTERNS = [
    "id", "_id", "id_", "customerid", "customer_id", "userid", "user_id",
    "rowid", "row_id", "index", "record_id", "recordid", "uuid", "guid",
    "order_id", "orderid", "transaction_id", "transactionid", "seq", "sequence",
]

# Business-value words for choosing the numeric column tests compare, highest
# priority first; a candidate matches when its lower-cased name contains one.
TARGET_NAME_PRIORITY = [
    "revenue", "sales", "order_value", "spend", "purchase", "profit", "churn",
    "score", "salary", "price", "amount", "value", "income", "cost", "margin",
    "conversion", "rate",
]

# Words that mark a binary outcome column (name contains one of them).
BINARY_TARGET_WORDS = [
    "survived", "churn", "default", "fraud", "converted", "purchased", "clicked",
    "subscribed", "cancelled", "returned", "outcome", "target", "label", "result",
    "response", "attrition", "dropout",
]

# Words that mark a time dimension (name contains one of them).
TIME_NAME_WORDS = [
    "date", "time", "year", "month", "week", "day", "timestamp", "created_at",
    "updated_at", "order_date", "purchase_date",
]

# Word pairs that suggest a customer-segment pair of numeric columns, in order.
SEGMENT_WORD_PAIRS = [
    ("income", "spend"),
    ("income", "score"),
    ("salary", "score"),
    ("revenue", "score"),
    ("income", "spending"),
]

# Domain keyword groups, tried in order against the joined lower-cased column
# names; the first group with any keyword contained in the text wins.
DOMAIN_KEYWORDS = [
    ("historical passenger transport", ["fare", "ticket", "cabin", "embarked", "pclass", "survived"]),
    ("e-commerce or CRM customer", ["order", "purchase", "churn", "salary", "region", "customer"]),
    ("healthcare or medical", ["patient", "diagnosis", "treatment", "hospital", "disease"]),
    ("education", ["student", "grade", "score", "school", "exam"]),
    ("financial or sales", ["price", "stock", "market", "revenue", "profit"]),
]
UNCLEAR_DOMAIN = "unclear"

# Report recommendations, in report order; the middle two are conditional.
NEXT_STEPS = [
    ("always", "Investigate flagged anomalies manually"),
    ("always", "Validate cluster labels with domain experts"),
    ("missing", "Address columns with high missing-value rates"),
    ("duplicates", "Deduplicate rows before further modelling"),
    ("always", "Consider predictive modelling on cleaned data"),
    ("always", "Schedule regular re-runs as new data arrives"),
]


def id_name_rule(name: str) -> bool:
    """True when the normalised name equals, starts with or ends with an ID pattern."""
    n = name.lower().replace(" ", "_")
    return any(n == p or n.startswith(p) or n.endswith(p) for p in ID_NAME_PATTERNS)
