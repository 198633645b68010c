"""System-wide gradient-boosted trees and station-level models."""
