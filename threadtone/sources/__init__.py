"""Read raw data landed by the collectors and parse it into post and comment records."""
