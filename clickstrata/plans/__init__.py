"""End-to-end jobs built from the operators: featurize, cluster, analyze and report runs."""
