"""Column names and class catalogues of the news, sonar and flower tables."""

from __future__ import annotations

# The 58 article features of the news-popularity data dictionary, in table order.
NEWS_FEATURES: list[str] = [
    "n_tokens_title", "n_tokens_content", "n_unique_tokens", "n_non_stop_words",
    "n_non_stop_unique_tokens", "num_hrefs", "num_self_hrefs", "num_imgs", "num_videos",
    "average_token_length", "num_keywords",
    "data_channel_is_lifestyle", "data_channel_is_entertainment", "data_channel_is_bus",
    "data_channel_is_socmed", "data_channel_is_tech", "data_channel_is_world",
    "kw_min_min", "kw_max_min", "kw_avg_min", "kw_min_max", "kw_max_max", "kw_avg_max",
    "kw_min_avg", "kw_max_avg", "kw_avg_avg",
    "self_reference_min_shares", "self_reference_max_shares", "self_reference_avg_sharess",
    "weekday_is_monday", "weekday_is_tuesday", "weekday_is_wednesday", "weekday_is_thursday",
    "weekday_is_friday", "weekday_is_saturday", "weekday_is_sunday", "is_weekend",
    "lda_00", "lda_01", "lda_02", "lda_03", "lda_04",
    "global_subjectivity", "global_sentiment_polarity", "global_rate_positive_words",
    "global_rate_negative_words", "rate_positive_words", "rate_negative_words",
    "avg_positive_polarity", "min_positive_polarity", "max_positive_polarity",
    "avg_negative_polarity", "min_negative_polarity", "max_negative_polarity",
    "title_subjectivity", "title_sentiment_polarity", "abs_title_subjectivity",
    "abs_title_sentiment_polarity",
]

NEWS_TARGET = "shares"
NEWS_EXCLUDED = ["url", "timedelta"]

# The six one-hot data channel flags.
DATA_CHANNELS = [c for c in NEWS_FEATURES if c.startswith("data_channel_is_")]

# Popularity bands of the ensemble member outputs, in catalogue order.
BANDS: list[str] = ["low", "medium", "high"]

# Sonar band energies f01..f60 and the two classes (mine, rock).
SONAR_FEATURES: list[str] = [f"f{i:02d}" for i in range(1, 61)]
SONAR_CLASSES = ["M", "R"]

FLOWER_FEATURES: list[str] = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

# Default split dates of the time-ordered news jobs.
SCALER_FIT_BEFORE = "2014-01-01"
LATER_ARTICLES_FROM = "2014-07-01"
