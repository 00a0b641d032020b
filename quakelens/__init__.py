"""quakelens: seismometer and weather telemetry analytics on Spark.

The package reads label-described archive tables and waveform records,
cleans and profiles them, reduces correlated measurement groups to features,
finds operating regimes with k-means and Gaussian mixtures, trains
discriminant and nearest-neighbour classifiers of those regimes and scores a
live telemetry stream with the saved models.  Every step takes and returns
Spark DataFrames; only model-sized results (a few centres, moments or
coefficients) ever reach the driver.
"""

__version__ = "0.1.0"
