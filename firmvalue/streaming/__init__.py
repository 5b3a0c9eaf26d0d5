"""Tables updated incrementally between full builds as quote files arrive."""
