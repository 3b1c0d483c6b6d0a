"""Names and fixed values shared by every job."""

from __future__ import annotations

# The twelve measurement columns of a reading, in channel order (channels 1-12).
MEASUREMENTS: tuple[str, ...] = (
    "power_range_sensor_1",
    "power_range_sensor_2",
    "power_range_sensor_3",
    "power_range_sensor_4",
    "pressure_sensor_1",
    "pressure_sensor_2",
    "pressure_sensor_3",
    "pressure_sensor_4",
    "vibration_sensor_1",
    "vibration_sensor_2",
    "vibration_sensor_3",
    "vibration_sensor_4",
)

# The two class labels an operator may give a reading.
NORMAL = "Normal"
ABNORMAL = "Abnormal"
CLASSES: tuple[str, ...] = (ABNORMAL, NORMAL)

# Header line of the plant's CSV export, spelled as the source writes it
# (capitals, and a space inside the pressure names).
SOURCE_HEADER = (
    "Status,Power_range_sensor_1,Power_range_sensor_2,Power_range_sensor_3,"
    "Power_range_sensor_4,Pressure _sensor_1,Pressure _sensor_2,Pressure _sensor_3,"
    "Pressure _sensor_4,Vibration_sensor_1,Vibration_sensor_2,Vibration_sensor_3,"
    "Vibration_sensor_4"
)

# Columns of the delivered readings table, in stored order.
READING_COLUMNS: tuple[str, ...] = (
    "reading_id",
    "unit_id",
    "read_at",
    "ingested_at",
    "status",
    *MEASUREMENTS,
    "source_file",
)

# Statistics of the class profile, in report order.
PROFILE_STATISTICS: tuple[str, ...] = (
    "max", "min", "median", "mean", "variance", "mode", "q1", "q3",
)

# A delivery is late when it lands more than this long after the reading was taken.
LATE_AFTER_SECONDS = 6 * 3600

# Seed of the reproducible train/test split and of the seeded models.
SPLIT_SEED = 42
TRAIN_SHARE = 0.7
