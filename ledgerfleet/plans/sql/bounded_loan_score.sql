-- Raw score and the clamped, truncated score.
WITH {loans}, {risk}
SELECT row_index, raw_score, new_score FROM risk
