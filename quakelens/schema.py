"""Column names shared by every job.

The event summary keeps the archive label's column names, lower-cased.  The
eight model columns are the measurements the regime models use, in the order
a telemetry line carries them.
"""

KEY = "archived_record_number"

# The eight model columns, in telemetry-line order.
MODEL_COLUMNS = [
    "rms_x_axis_x100",
    "windspeed",
    "pressure",
    "air_temperature",
    "mean_x_axis_crossings",
    "mean_y_axis_crossings",
    "mean_z_axis_crossings",
    "wind_direction",
]

# Every event summary column, in archive order.
SUMMARY_COLUMNS = [
    "archived_record_number",
    "seismic_time_sols",
    "original_file_number",
    "original_record_number",
    "data_acquisition_sol",
    "data_acquisition_hour",
    "data_acquisition_minute",
    "data_acquisition_second",
    "median_x_axis",
    "first_x_axis",
    "maximum_x_axis",
    "minimum_x_axis",
    "rms_x_axis_x100",
    "rms_y_axis_x100",
    "rms_z_axis_x100",
    "mean_x_axis_crossings",
    "mean_y_axis_crossings",
    "mean_z_axis_crossings",
    "meteo_time_sols",
    "windspeed",
    "pressure",
    "wind_direction",
    "air_temperature",
    "wind_seismic_interval",
]

# The measured columns: all but the record key.
MEASURED_COLUMNS = SUMMARY_COLUMNS[1:]

# Features the regime classifiers use, raw and unscaled.
CLASSIFIER_FEATURES = ["windspeed", "air_temperature", "pressure", "rms_x_axis_x100"]

# Waveform products and the axis each one describes.
AMPLITUDE_PRODUCTS = {"x": "xamp", "y": "yamp", "z": "zamp"}
CROSSING_PRODUCTS = {"x": "xfreq", "y": "yfreq", "z": "zfreq"}

# Seconds in one sol, the planet's day.
SOL_SECONDS = 88775.0

# Meanings attached to regimes: the high-signal regime is a possible quake.
EVENT_MEANING = "Posible sismo"
NORMAL_MEANING = "Datos normales"
