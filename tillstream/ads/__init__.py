"""Jobs and reports for the ad impression and click feeds."""
