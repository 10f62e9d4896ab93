"""Generic, skew-tolerant DataFrame operators that are independent of the bulletin schema."""
