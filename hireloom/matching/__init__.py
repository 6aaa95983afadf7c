"""Candidate entity resolution, job title matching and referral chain tracing."""
