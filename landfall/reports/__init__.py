"""Build and publish the four monthly reports and analysts' custom reports."""
