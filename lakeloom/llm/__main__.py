from lakeloom.llm.cli import main

raise SystemExit(main())
