"""Data quality: validation rules, profiles and reports on deliveries and logs."""
