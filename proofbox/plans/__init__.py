"""Runnable jobs: each takes ``(spark, data_dir)`` (plus optional parameters), loads the domain
tables from ``data_dir`` and returns the job's result as a DataFrame. Jobs that change data write
new snapshots under the session's checkpoint folder and return a summary.
"""

# Reporting instant used when a job is not given one. Operators never read the wall clock, so
# reruns are reproducible; production schedules pass the run's own instant.
REPORT_AS_OF = "2025-06-30 18:00:00"
# The payroll period end used when none is given.
PAYROLL_END = "2025-06-29"
# The first Monday of the four weeks that the demand forecast covers.
FORECAST_START = "2025-06-02"
