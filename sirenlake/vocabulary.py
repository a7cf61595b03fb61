"""Event types, labels and service-level targets shared across the platform."""

CALL = "call_received"
DISPATCHED = "ambulance_dispatched"
ON_SCENE = "arrived_on_scene"
DEPARTED = "departed_scene"
AT_HOSPITAL = "arrived_hospital"
AVAILABLE = "ambulance_available"

# Incident stages in order, mapped to their timestamp columns.
STAGE_TIMESTAMP_COLUMNS = {
    CALL: "ts_call",
    DISPATCHED: "ts_dispatch",
    ON_SCENE: "ts_scene",
    DEPARTED: "ts_depart",
    AT_HOSPITAL: "ts_hospital",
}
STAGES = tuple(STAGE_TIMESTAMP_COLUMNS)
EVENT_TYPES = (*STAGES, AVAILABLE)

# Canonical labels, mapped to the synonyms that people and models use for them.
TYPE_SYNONYMS = {
    "road_accident": ("accident", "traffic_accident", "rta"),
    "cardiac": ("heart", "heart_attack"),
    "heat_stroke": ("heatstroke", "heat"),
    "violence": ("assault", "fight"),
    "fall": (),
    "respiratory": ("breathing", "asthma"),
    "maternity": ("pregnancy", "labour", "labor", "delivery"),
    "other": ("unknown",),
}
SEVERITY_SYNONYMS = {
    "critical": ("severe",),
    "serious": ("urgent",),
    "moderate": ("medium",),
    "minor": ("mild", "low"),
}
INCIDENT_TYPES = tuple(TYPE_SYNONYMS)
SEVERITIES = tuple(SEVERITY_SYNONYMS)
CRITICAL = "critical"

ACCEPTED_VALUES = {
    "event_type": EVENT_TYPES,
    "incident_type": INCIDENT_TYPES,
    "severity": SEVERITIES,
}

RESPONSE_TARGET_MINUTES = 15
GOLDEN_HOUR_MINUTES = 60
