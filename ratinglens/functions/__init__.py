"""Column functions: titles and genres, rating keys and the event codec."""
from ratinglens.functions.ratings import (
    epoch_seconds, is_complete, is_half_star, is_training, nan_as_null,
    serving_key, split_bucket, user_from_serving_key,
)
from ratinglens.functions.titles import (
    genre_list, has_genre_substring, has_genre_token, search_title,
    year_first_match, year_from_suffix,
)

__all__ = [
    
    "epoch_seconds", "is_complete", "is_half_star", "is_training", "nan_as_null",
    "serving_key", "split_bucket", "user_from_serving_key",
    "genre_list", "has_genre_substring", "has_genre_token", "search_title",
    "year_first_match", "year_from_suffix",
]
