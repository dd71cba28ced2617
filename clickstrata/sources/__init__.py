"""Scans, sinks and catalog registration: log lines, typed log tables, feature files, runs."""
