-- Ten equal-width bins of the ratings.
WITH vals AS (SELECT rating AS v FROM rating_history WHERE rating IS NOT NULL AND NOT isnan(rating)),
{hist10}
