"""Table operators: hit parsing, featurization, k-means and cluster reports."""
