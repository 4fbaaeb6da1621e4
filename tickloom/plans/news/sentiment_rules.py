"""Constants for rule-based sentiment scoring.

The rules and weights come from VADER, published by Hutto and Gilbert (ICWSM 2014).
"""

# A valence sum s is normalized to s / sqrt(s * s + NORMALIZATION_ALPHA).
NORMALIZATION_ALPHA = 15

# Increase in valence magnitude from a booster word.
BOOST_INCREMENT = 0.293

# Multiplier for a valence within NEGATION_WINDOW words after a negation.
NEGATION_FACTOR = -0.74
NEGATION_WINDOW = 3

# Increase in valence magnitude for an all-caps term.
ALL_CAPS_INCREMENT = 0.733

# Multipliers for valences before and after a contrast word.
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5

# Each exclamation mark, up to the cap, increases the magnitude of a text's sum. Near-zero sums count as neutral.
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
NEUTRAL_TOLERANCE = 1e-9
