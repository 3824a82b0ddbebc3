"""The warehouse jobs: builders, checks, reports and their refresh plans."""

STRICT = "strict"
LENIENT = "lenient"
PROFILES = (STRICT, LENIENT)
