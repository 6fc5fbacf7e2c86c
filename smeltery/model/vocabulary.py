"""Allowed values for enumerated source columns."""

# Ordered scales, from low to high.
THREAT_LEVELS = ("low", "medium", "high", "critical")
CLASSIFICATIONS = ("unclassified", "confidential", "secret", "top_secret")

# Unordered categories.
DOMAINS = ("land", "sea", "air", "space", "cyber")
IFF_STATUSES = ("friend", "foe", "neutral", "unknown")
UNIT_STATUSES = ("ready", "engaged", "damaged", "destroyed", "retreat")
SENSOR_STATUSES = ("active", "inactive", "degraded")
ALERT_STATUSES = ("active", "resolved", "acknowledged", "dismissed")
ROLES = ("commander", "analyst", "operator")
WEATHER_TYPES = ("rain", "fog", "storm", "solar_flare")
INTERFERENCE_EFFECTS = ("jammed", "spoofed", "disabled", "ddos")
ENGAGEMENT_RESULTS = ("destroyed", "damaged", "escaped", "missed")
TARGET_TYPES = ("missile", "aircraft", "tank", "ship", "drone")
INTENTS = ("attack", "recon", "retreat", "unknown")
RULE_NAMES = (
    "no_collateral",
    "restrict_airspace",
    "engage_foe_only",
    "minimize_civilian_risk",
)

# The only role authorised to issue or view commands.
COMMANDER = "commander"
