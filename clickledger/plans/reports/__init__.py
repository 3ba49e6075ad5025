"""Reports for advertisers and the media buying team."""
