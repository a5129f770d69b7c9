"""Line parsers with quarantine reasons, and text sinks."""
