"""Structured Streaming ingestion of review deliveries and the results kept current by it."""

__all__ = [
    
    
    
]
