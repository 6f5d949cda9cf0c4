"""Report builds driven by a stream of landing workbooks."""

from outagewise.streaming.landing import LandingProcessor, listing_stream, run_landing_stream

__all__ = ["LandingProcessor", "listing_stream", "run_landing_stream"]
