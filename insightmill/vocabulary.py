"""Names and label sets shared by prompts, judges and reports."""

# The labels that the model is asked to choose from.
SENTIMENTS = ("positive", "negative", "neutral")
TOPICS = ("product_quality", "service", "price", "atmosphere")

# Report label for replies without a recognized sentiment.
UNUSABLE = "unusable"

# The three standard judges and their possible verdicts.
SENTIMENT_JUDGE = "sentiment_correctness"
SCHEMA_JUDGE = "schema_compliance"
TOPICS_JUDGE = "topics_relevance"
JUDGE_NAMES = (SENTIMENT_JUDGE, SCHEMA_JUDGE, TOPICS_JUDGE)
PASS = "pass"
FAIL = "fail"

# The default prompt name and the registry aliases updated during a release.
INSIGHT_PROMPT = "insight_extractor"
PRODUCTION = "production"
STAGING = "staging"
