"""Reports on the cleaned data: revenue, sessions, users and pages."""
