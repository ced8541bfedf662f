"""Library test suite. Requires the TEST_DATA_DIR environment variable."""
