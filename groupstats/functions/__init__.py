"""Column expressions: missing tokens, number parsing, recodes, distributions."""

from groupstats.functions.text import (
    MISSING_TOKENS, EXPERIENCE_LEVELS, REMOTE_LEVELS, SIZE_LEVELS,
    null_if_missing, is_missing, parse_number, remote_status, title_case,
    decode_experience, experience_level, ordered_level, label_arms,
)
